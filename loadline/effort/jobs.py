"""Effort estimation jobs that read from a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadline import stages
from loadline.effort import estimates, reliability
from loadline.plans import runs
from loadline.settings import DEFAULT_HOLDOUT_START
from loadline.sources.tables import Tables


def sheet_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct owners of each timesheet."""
    return estimates.get_timesheet_owners(Tables(spark, data_dir)["timesheets"])


def named_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each time entry with the name of its timesheet owner."""
    tables = Tables(spark, data_dir)
    entries = tables["time_entries"].drop("comments", "entered_at")
    return estimates.named_entries(entries, tables["timesheets"])


def daily_task_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum logged hours per user, task, service and work date."""
    return estimates.aggregate_daily_hours(named_time_entries(spark, data_dir))


def client_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the daily totals per user, task name and client."""
    return estimates.client_estimates(stages.load_daily_sums(Tables(spark, data_dir)))


def user_task_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the client estimates into one planning estimate per user and task name."""
    return estimates.user_task_estimates(client_estimates(spark, data_dir))


def estimate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sample size and dispersion of the daily totals for each estimate."""
    return reliability.compute_estimate_spread(
        stages.load_daily_sums(Tables(spark, data_dir))
    )


def approx_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of daily hours per task name."""
    return reliability.compute_approx_quantiles(
        stages.load_daily_sums(Tables(spark, data_dir))
    )


def unusual_task_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily totals that are outliers for their task name and would distort an estimate."""
    return reliability.find_outlier_days(daily_task_hours(spark, data_dir))


def estimate_backtest(
    spark: SparkSession, data_dir: str, holdout_start: datetime = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Backtest estimates against the hours logged in the holdout period, per service."""
    return reliability.backtest_estimates(
        daily_task_hours(spark, data_dir), holdout_start
    )


def estimates_as_of_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute point-in-time estimates for each past planning run."""
    tables = Tables(spark, data_dir)
    settings_by_run = runs.collect_run_settings(tables["plan_runs"])
    as_of_by_run = {
        run_id: settings.as_of for run_id, settings in settings_by_run.items()
    }
    return reliability.compute_estimates_as_of(
        tables["time_entries"], tables["timesheets"], as_of_by_run
    )
