"""Data quality jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadline import stages
from loadline.effort import estimates
from loadline.effort.jobs import named_time_entries, sheet_owners
from loadline.operators.joins import union_all
from loadline.plans.capacity import TASK_KEY_COLUMNS
from loadline.quality import audits, dates, spellings
from loadline.settings import EXPORT_TIME_SETTINGS, PlanSettings
from loadline.sinks.destination import Destination
from loadline.sources import conform
from loadline.sources.tables import Tables


def stage_counts(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Count a run's employees, entries joined to owners, daily totals, estimates and projects."""
    tables = Tables(spark, data_dir)
    entry_groups = estimates.aggregate_entries(
        tables["time_entries"], tables["timesheets"]
    )
    return audits.stage_counts(
        tables["employees"], entry_groups, stages.load_recent_projects(tables, settings)
    )


def dropped_hours_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the hours excluded from estimates, by month and missing key."""
    return audits.audit_dropped_hours(named_time_entries(spark, data_dir))


def join_key_audit(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Count the unmatched rows and fan-out in each of the plan's joins."""
    tables = Tables(spark, data_dir)
    tasks = stages.load_tasks(tables)
    join_specs = {
        "entry_owner": (
            tables["time_entries"],
            sheet_owners(spark, data_dir),
            ["timesheet_key"],
        ),
        "task_completion": (tasks, tables["task_completions"], TASK_KEY_COLUMNS),
        "task_assignee": (tasks, tables["task_assignments"], TASK_KEY_COLUMNS),
        "project_task": (
            stages.load_recent_projects(tables, settings),
            tasks,
            ["project_number"],
        ),
    }
    return union_all(
        audits.audit_join(name, *spec) for name, spec in join_specs.items()
    )


def validate_dates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count date values by format and quarantine rows with malformed dates."""
    tables = Tables(spark, data_dir)
    classified = dates.classify_dates(
        {name: tables[name] for name in conform.DATE_TEXT_COLUMNS}
    )
    Destination.at(spark, output).replace(
        "malformed_dates", dates.filter_malformed_dates(classified)
    )
    return dates.summarize_date_formats(classified)


def repeated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate time entries in the export, whose hours are counted more than once."""
    return audits.find_duplicate_entries(Tables(spark, data_dir)["time_entries"])


def task_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of each task name and pick the most frequent as canonical."""
    tables = Tables(spark, data_dir)
    return spellings.cluster_task_names(tables["project_tasks"], tables["time_entries"])


def misspelled_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assignees whose name differs from a listed employee's only in case or whitespace."""
    tables = Tables(spark, data_dir)
    return spellings.find_misspelled_assignees(
        tables["task_assignments"], tables["employees"]
    )
