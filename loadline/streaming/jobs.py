"""Entry points that backfill the streaming jobs from a directory of input tables.

Each one replays a stored table through its stream in several batches and returns the result table.
To process live data instead, call ``start`` or ``catch_up`` on the job's class.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from loadline.folders import new_checkpoint_path
from loadline.sources.tables import Tables
from loadline.streaming import answers, calls, entries
from loadline.streaming.base import StreamJob


def stream_time_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync each employee's time entries with their latest valid timesheet response."""
    return _run_backfill(
        answers.TimeEntryFeed(spark, _resolve_output_dir(spark, output)), data_dir
    )


def stream_task_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync each project's tasks, assignees and completions with its latest API responses."""
    return _run_backfill(
        answers.TaskSetFeed(spark, _resolve_output_dir(spark, output)), data_dir
    )


def stream_client_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update client estimates incrementally as time entries arrive, however late."""
    timesheets = Tables(spark, data_dir)["timesheets"]
    return _run_backfill(
        entries.EstimateFeed(spark, _resolve_output_dir(spark, output), timesheets),
        data_dir,
    )


def stream_period_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate hours per user and half-month, and track those saved after the period ended."""
    timesheets = Tables(spark, data_dir)["timesheets"]
    return _run_backfill(
        entries.PeriodHoursFeed(spark, _resolve_output_dir(spark, output), timesheets),
        data_dir,
    )


def stream_endpoint_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Compute hourly call counts, failures and response times for each endpoint."""
    lateness = _lateness(spark, data_dir, lateness)
    monitor = calls.EndpointHealthMonitor(
        spark, _resolve_output_dir(spark, output), lateness
    )
    return _run_backfill(monitor, data_dir)


def stream_fetch_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Sessionize each account's API calls into fetch runs and report their duration and size."""
    lateness = _lateness(spark, data_dir, lateness)
    return _run_backfill(
        calls.FetchRunMonitor(spark, _resolve_output_dir(spark, output), lateness),
        data_dir,
    )


def quota_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Assign a quota status to each report call in the stream exactly once."""
    lateness = _lateness(spark, data_dir, lateness)
    monitor = calls.QuotaMonitor(spark, _resolve_output_dir(spark, output), lateness)
    monitor.backfill(Tables(spark, data_dir)[monitor.source])
    monitor.close()
    return monitor.result()


def _resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or new_checkpoint_path(spark, "stream")


def _lateness(
    spark: SparkSession, data_dir: str, override: timedelta | None
) -> timedelta:
    """Return ``override`` if set, otherwise compute a watermark delay that drops no calls."""
    return (
        calls.compute_watermark_delay(Tables(spark, data_dir)["api_calls"])
        if override is None
        else override
    )


def _run_backfill(job: StreamJob, data_dir: str) -> DataFrame:
    # The comments column accounts for most of the time entry bytes, and no entry stream reads it.
    job.backfill(Tables(job.spark, data_dir)[job.source].drop("comments"))
    return job.result()
