"""End-to-end pipeline from landed API responses to a published plan."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.effort import estimates
from loadline.folders import materialize
from loadline.operators.joins import lookup, union_all
from loadline.plans import capacity, publishing
from loadline.quality import audits
from loadline.session import run_concurrently
from loadline.settings import PlanSettings
from loadline.sinks.destination import Destination
from loadline.sources import fetch, records, responses, wire


@dataclass(frozen=True)
class PublishedRun:
    """The outputs of a run, as read back from its destination."""

    plan: DataFrame
    watch_list: DataFrame
    variables: DataFrame
    unusable_responses: DataFrame
    employees_without_timesheets: DataFrame
    timesheet_rejects: DataFrame
    stage_counts: DataFrame


class EndpointResponses(NamedTuple):
    """An endpoint's latest required responses (``answers``) and validation results (``judged``)."""

    answers: DataFrame
    judged: DataFrame


def filter_by_request_key(
    landed: DataFrame, keys: DataFrame, key_column: str
) -> DataFrame:
    """Return the responses whose request key appears in ``key_column`` of ``keys``."""
    request_keys = keys.select(F.col(key_column).alias("request_key")).distinct()
    return lookup(landed, request_keys, ["request_key"], "left_semi")


def settle(
    landed: DataFrame, endpoint: str, needed: DataFrame | None = None
) -> EndpointResponses:
    """Decode an endpoint's responses and materialize records only for those the run uses.

    The run uses the latest response for each key in the single-column ``needed`` (default: all
    keys). The rest must still be read to report invalid responses, but only their outcome is stored.
    """
    is_required = F.lit(True)
    if needed is not None:
        keys = (
            needed.toDF("request_key").distinct().withColumn("is_needed", is_required)
        )
        landed = lookup(landed, keys, ["request_key"])
        is_required = F.col("is_needed")
    if endpoint == "timesheet":
        timesheets = responses.decode(
            landed, endpoint, wire.SHEET_FIELDS_WITHOUT_COMMENTS
        )
        decoded = records.with_empty_sheets(timesheets)
    else:
        known_fields = wire.TASK_FIELDS if endpoint == "tasks" else ()
        decoded = responses.decode(landed, endpoint, beyond=known_fields)
    stored = materialize(
        responses.compact_responses(decoded, is_required), partition_by=["is_answer"]
    )
    return EndpointResponses(stored.filter("is_answer"), stored.filter("NOT is_answer"))


def sessions_of(answers: DataFrame) -> DataFrame:
    """Extract and aggregate the time entries in timesheet responses."""
    return estimates.aggregate_entries(
        records.time_entries(answers), records.timesheets(answers)
    )


def find_timesheet_issues(
    employees: DataFrame, timesheets: EndpointResponses
) -> dict[str, DataFrame]:
    """Report employees without timesheets and timesheet rejects, both missing from the estimates."""
    non_empty = timesheets.answers.filter(F.col("record_count") > 0)
    covered_keys = non_empty.select(F.col("request_key").alias("employee_key"))
    return {
        "employees_without_timesheets": lookup(
            employees, covered_keys, ["employee_key"], "left_anti"
        ),
        "timesheet_rejects": records.timesheet_rejects(timesheets.judged),
    }


def build_task_tables(
    task_list_responses: DataFrame, completion_responses: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Extract tasks, completions and assignments from the responses of the two task endpoints."""
    return (
        records.project_tasks(task_list_responses).drop("position"),
        records.task_completions(completion_responses),
        records.task_assignments(task_list_responses),
    )


def build_task_set(
    task_list_responses: DataFrame, completion_responses: DataFrame
) -> DataFrame:
    """Return one row per task, completion and assignee for projects that have a task list."""
    joined = capacity.join_task_details(
        *build_task_tables(task_list_responses, completion_responses)
    )
    return capacity.reorder_columns(joined, capacity.TASK_SET_COLUMNS)


def recent_projects(report_responses: DataFrame, settings: PlanSettings) -> DataFrame:
    """Return the projects to plan, based on the latest report pages."""
    return capacity.get_recent_projects(
        records.extract_report_lines(report_responses), settings.cutoff
    )


def get_required_requests(landed: DataFrame, settings: PlanSettings) -> DataFrame:
    """Return the API requests required by the latest employee list and project report."""
    return fetch.build_required_requests(
        records.employees(responses.decode_latest(landed, "employee")),
        recent_projects(responses.decode_latest(landed, "report"), settings),
    )


def run(
    landed: DataFrame,
    destination: Destination,
    settings: PlanSettings,
    project_limit: int | None = None,
) -> PublishedRun:
    """Compute estimates from landed responses, then build and publish the plan.

    Invalid responses and timesheets without entries are reported and don't fail the run. Every
    output is fully overwritten, so an interrupted run is safe to rerun. With ``project_limit``,
    tasks are loaded only for that many projects from the top of the report.
    """

    def load_timesheets() -> (
        tuple[EndpointResponses, DataFrame, EndpointResponses, DataFrame]
    ):
        employee_responses = settle(landed, "employee")
        employees = records.employees(employee_responses.answers)
        timesheets = settle(landed, "timesheet", employees.select("employee_key"))
        return (
            employee_responses,
            employees,
            timesheets,
            materialize(sessions_of(timesheets.answers)),
        )

    def load_projects() -> (
        tuple[EndpointResponses, DataFrame, list[EndpointResponses], DataFrame]
    ):
        report = settle(landed, "report")
        projects = projects_to_load = materialize(
            recent_projects(report.answers, settings)
        )
        if project_limit is not None:
            projects_to_load = capacity.limit_projects(projects, project_limit)
        keys = projects_to_load.select("project_number")
        task_responses = run_concurrently(
            spark, [partial(settle, landed, e, keys) for e in ("tasks", "task")]
        )
        tables = build_task_tables(*(result.answers for result in task_responses))
        return (
            report,
            projects,
            task_responses,
            capacity.join_projects_to_tasks(projects, *tables),
        )

    spark = landed.sparkSession
    timesheet_data, project_data = run_concurrently(
        spark, [load_timesheets, load_projects]
    )
    (employee_responses, employees, timesheets, entry_groups), (
        report,
        projects,
        task_responses,
        plan_rows,
    ) = (timesheet_data, project_data)
    outcomes = [
        result.judged.drop("records")
        for result in (employee_responses, timesheets, report, *task_responses)
    ]
    quality_reports = {
        "unusable_responses": responses.get_invalid_responses(union_all(outcomes)),
        **find_timesheet_issues(employees, timesheets),
        "stage_counts": audits.stage_counts(employees, entry_groups, projects),
    }
    client_estimates = estimates.client_estimates(
        estimates.filter_complete_groups(entry_groups)
    )
    plan = capacity.with_estimates(
        capacity.drop_client_tasks(plan_rows, settings.client_task_pattern),
        estimates.user_task_estimates(client_estimates),
    )
    published, published_reports = run_concurrently(
        spark,
        [
            partial(publishing.publish, plan, destination, settings),
            partial(destination.replace_all, quality_reports),
        ],
    )
    return PublishedRun(
        plan=published[publishing.PLAN_TABLE],
        watch_list=published[publishing.WATCH_LIST_TABLE],
        variables=published[publishing.VARIABLES_TABLE],
        **published_reports,
    )
