"""Reporting jobs over a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadline import stages
from loadline.effort.jobs import named_time_entries
from loadline.reports import hours, progress, quota
from loadline.settings import EXPORT_TIME_SETTINGS, PlanSettings
from loadline.sources.tables import Tables

# The backlog report covers the year of the run and this many whole years before it.
BACKLOG_YEARS = 2


def task_status(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Return one row per task with its status: finished, overdue, started or waiting."""
    tables = Tables(spark, data_dir)
    tasks = stages.load_task_summaries(tables)
    return progress.task_status(tasks, tables["task_assignments"], settings.as_of)


def schedule_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how many days tasks finish late, per task name."""
    return progress.compute_slippage(
        stages.load_task_summaries(Tables(spark, data_dir))
    )


def effort_to_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the total hours taken to finish a task, per task name."""
    tables = Tables(spark, data_dir)
    return progress.compute_effort_to_finish(
        stages.load_task_summaries(tables), tables["time_entries"]
    )


def backlog_by_period(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Count started, finished, running and overdue tasks per half-month, up to the run date."""
    first_day = date(settings.as_of.year - BACKLOG_YEARS, 1, 1)
    tasks = stages.load_task_summaries(Tables(spark, data_dir))
    return progress.compute_backlog(tasks, first_day, settings.as_of.date())


def assigned_vs_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare who was assigned to each task with who logged hours on it."""
    assignments = Tables(spark, data_dir)["task_assignments"]
    return hours.compare_assigned_to_logged(
        assignments, named_time_entries(spark, data_dir)
    )


def hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the hours by client, campaign and project, with subtotals and a grand total."""
    return hours.rollup_hours(Tables(spark, data_dir)["time_entries"])


def project_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each project's hours per half-month, with a running total."""
    return hours.compute_project_burn(Tables(spark, data_dir)["time_entries"])


def approx_client_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct counts of people and tasks per client, monthly and all-time."""
    return hours.estimate_client_headcount(named_time_entries(spark, data_dir))


def timesheet_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive weeks for which an employee's timesheet is missing."""
    return hours.find_timesheet_gaps(Tables(spark, data_dir)["timesheets"])


def rolling_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's remaining quota at each report API call."""
    return quota.quota_status(
        quota.get_quota_calls(Tables(spark, data_dir)["api_calls"])
    )
