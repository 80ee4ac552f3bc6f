"""Derive periods, labels and variables for requested planning runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.functions.periods import first_day_of_period, period_label, period_number
from loadline.functions.times import time_literal
from loadline.settings import EXPORT_TIME_SETTINGS, Period, PlanSettings

# Each run triggers its own Spark jobs. Callers must split larger backfills into batches.
MAX_RUNS = 2_000


def build_planning_periods(plan_runs: DataFrame, lookback_days: int) -> DataFrame:
    """Compute each run's period, label and cutoff, mirroring :class:`PlanSettings`."""
    has_explicit_period = (
        F.col("given_start").isNotNull() & F.col("given_end").isNotNull()
    )
    next_period = period_number(F.col("as_of")) + 1
    first_day = first_day_of_period(next_period)
    last_day = F.date_sub(first_day_of_period(next_period + 1), 1)
    start = F.when(has_explicit_period, F.col("given_start")).otherwise(
        first_day.cast("timestamp_ntz")
    )
    end = F.when(has_explicit_period, F.col("given_end")).otherwise(
        last_day.cast("timestamp_ntz")
    )
    return plan_runs.select(
        "run_id",
        start.alias("period_start"),
        end.alias("period_end"),
        period_label(start).alias("period_label"),
        (F.col("as_of") - F.make_dt_interval(F.lit(lookback_days))).alias("cutoff"),
    )


def build_period_variables(
    periods: DataFrame, period_hours: float | None = None
) -> DataFrame:
    """Return ``Start``, ``End`` and ``Period Hours`` rows for each run. Hours default to null."""

    def format_to_seconds(column: str) -> Column:
        return F.substring_index(F.col(column).cast("string"), ".", 1)

    variables = {
        "Start": format_to_seconds("period_start"),
        "End": format_to_seconds("period_end"),
        "Period Hours": F.lit(period_hours).cast("string"),
    }
    return periods.withColumns(variables).unpivot(
        "run_id", list(variables), "variable", "value"
    )


def build_single_run(
    spark: SparkSession, period: Period, run_id: int | None
) -> DataFrame:
    """Build a single-row DataFrame for ``period`` to pass to :func:`build_period_variables`."""
    return spark.range(0, 1, numPartitions=1).select(
        F.lit(run_id).cast("long").alias("run_id"),
        time_literal(period.start).alias("period_start"),
        time_literal(period.end).alias("period_end"),
    )


def collect_run_settings(
    plan_runs: DataFrame, base_settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> dict[int, PlanSettings]:
    """Collect each run's settings, keyed by run ID and ordered by ``as_of``, then ``run_id``."""
    rows = plan_runs.orderBy("as_of", "run_id").take(MAX_RUNS + 1)
    if len(rows) > MAX_RUNS:
        raise ValueError(f"more than {MAX_RUNS} runs were requested at once")
    return {
        run.run_id: replace(
            base_settings,
            as_of=run.as_of,
            given_start=run.given_start,
            given_end=run.given_end,
        )
        for run in rows
    }
