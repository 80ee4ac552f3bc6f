"""Input tables: the project service's export, API responses and call log, and personnel records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadline.session import tune_partitioning

# Explicit schemas avoid schema inference from file footers, and streaming reads require them.
SCHEMAS = {
    "api_responses": """
        response_id bigint, endpoint string, request_key string, status int, reason string,
        elapsed_ms bigint, fetched_at timestamp_ntz, body string""",
    "api_calls": """
        call_id bigint, quota_key string, endpoint string, called_at timestamp_ntz, status int,
        elapsed_ms bigint, logged_at timestamp_ntz""",
    "employees": "employee_key string, user_name string, department string",
    "timesheets": "timesheet_key string, employee_key string, user_name string, start_date date",
    "time_entries": """
        entry_id bigint, timesheet_key string, project_full_name string, project_number string,
        task_id string, work_date timestamp_ntz, service_code string, service_description string,
        task_name string, campaign_name string, client_name string, task_key string,
        actual_hours double, comments string, entered_at timestamp_ntz""",
    "project_report": "report_pos bigint, project_number string, first_task_start string",
    "project_tasks": """
        task_key string, source_project string, project_number string, task_name string,
        act_start string, plan_start string, plan_complete string, description string""",
    "task_completions": "task_key string, source_project string, act_complete string",
    "task_assignments": "task_key string, source_project string, user_name string",
    "plan_runs": """
        run_id bigint, as_of timestamp_ntz, given_start timestamp_ntz, given_end timestamp_ntz""",
    "work_terms": """
        terms_id bigint, employee_key string, valid_from date, day_hours array<double>,
        leaving_date date""",
    "absences": """
        absence_id bigint, employee_key string, kind string, first_day date, last_day date,
        hours_per_day double""",
}


@dataclass(frozen=True)
class Tables:
    """Reader for a directory with one ``<table>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        tune_partitioning(self.spark)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
