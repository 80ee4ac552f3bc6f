"""Estimate reliability: dispersion statistics, outlier detection and backtesting."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadline.effort import estimates
from loadline.effort.estimates import (
    CLIENT_ESTIMATE_KEYS,
    ESTIMATE_KEYS,
    NARROW_DAY_KEYS,
)
from loadline.functions.hours import hours_or_zero
from loadline.functions.times import time_literal
from loadline.operators.joins import lookup
from loadline.operators.quantiles import build_histogram, quantile, sample_stddev


def compute_estimate_spread(daily_df: DataFrame) -> DataFrame:
    """Return each estimate with the count, mean, stddev and exact quantiles of its daily totals."""
    stats_df = (
        build_histogram(daily_df, ESTIMATE_KEYS, F.col("actual_hours"))
        .groupBy(*ESTIMATE_KEYS)
        .agg(
            F.max("size").alias("days"),
            F.max("mean").alias("pooled_mean"),
            sample_stddev().alias("stddev"),
            F.min("value").alias("min_hours"),
            quantile(0.5).alias("median_hours"),
            quantile(0.9).alias("p90_hours"),
            F.max("value").alias("max_hours"),
        )
    )
    return _compute_estimates(daily_df).join(stats_df, list(ESTIMATE_KEYS))


def compute_approx_quantiles(
    daily_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the p50, p90 and p99 of daily hours per task name using a mergeable sketch."""
    percentiles = F.percentile_approx(
        "actual_hours", [0.5, 0.9, 0.99], int(1 / rank_error)
    )
    return daily_df.groupBy("task_name").agg(
        F.count("*").alias("days"),
        *(percentiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
    )


def find_outlier_days(daily_df: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find daily totals more than ``iqr_multiplier`` IQRs outside their task name's quartiles."""
    q1, q3 = quantile(0.25), quantile(0.75)
    margin = iqr_multiplier * (q3 - q1)
    hours = F.col("actual_hours")
    bounds_df = (
        build_histogram(daily_df, ["task_name"], hours)
        .groupBy("task_name")
        .agg((q1 - margin).alias("low_limit"), (q3 + margin).alias("high_limit"))
    )
    is_within_bounds = hours.between(F.col("low_limit"), F.col("high_limit"))
    return lookup(daily_df, bounds_df, ["task_name"], "inner").filter(~is_within_bounds)


def backtest_estimates(daily_df: DataFrame, holdout_start: datetime) -> DataFrame:
    """Fit estimates on work before ``holdout_start`` and evaluate them per service on the rest."""
    is_train = F.col("work_date") < time_literal(holdout_start)
    estimates_df = _compute_estimates(daily_df.filter(is_train))
    holdout_df = lookup(daily_df.filter(~is_train), estimates_df, ESTIMATE_KEYS)
    actual = F.col("actual_hours")
    estimate = F.col("estimate")
    return holdout_df.groupBy("service_code").agg(
        F.count("*").alias("test_days"),
        F.count(estimate).alias("covered_days"),
        F.avg(F.when(estimate.isNotNull(), actual)).alias("mean_actual"),
        F.avg(estimate).alias("mean_estimate"),
        F.avg(F.abs(actual - estimate)).alias("mean_abs_error"),
    )


def compute_estimates_as_of(
    entries: DataFrame, timesheets: DataFrame, as_of_by_run: Mapping[int, datetime]
) -> DataFrame:
    """Compute point-in-time estimates from the entries saved before each run's as-of time.

    The history is shuffled once, not once per run. Each entry is tagged with the first run it is
    visible to. A client estimate is hours divided by days, and both are cumulative across runs:
    hours count from the entry's first run, and a day counts from the first run that includes any
    of its entries. Only these small increments are exploded to later runs. Neither the exploded
    rows nor the entries that are visible to no run are shuffled.
    """
    run_ids = sorted(as_of_by_run, key=as_of_by_run.get)
    entered_at = F.col("entered_at")
    visible_run_indexes = [
        F.when(entered_at < time_literal(as_of_by_run[run_id]), i)
        for i, run_id in enumerate(run_ids)
    ]
    tagged_df = entries.withColumn(
        "first_run", F.coalesce(*visible_run_indexes, F.lit(len(run_ids)))
    )
    visible_df = tagged_df.filter(F.col("first_run") < len(run_ids))
    day_window = Window.partitionBy(*NARROW_DAY_KEYS).orderBy("first_run")
    increments = (
        estimates.repartition_entries(visible_df, timesheets)
        .withColumn("begins_day", F.row_number().over(day_window) == 1)
        .groupBy(*CLIENT_ESTIMATE_KEYS, "first_run")
        .agg(
            F.count_if("begins_day").alias("days"),
            F.sum(hours_or_zero()).alias("hours"),
        )
    )
    all_run_ids = F.lit(run_ids).cast("array<bigint>")
    affected_run_ids = F.slice(all_run_ids, F.col("first_run") + 1, len(run_ids))
    client_estimates = (
        increments.withColumn("run_id", F.explode(affected_run_ids))
        .groupBy("run_id", *CLIENT_ESTIMATE_KEYS)
        .agg((F.sum("hours") / F.sum("days")).alias("estimate"))
    )
    return estimates.user_task_estimates(client_estimates, "run_id")


def _compute_estimates(daily_df: DataFrame) -> DataFrame:
    return estimates.user_task_estimates(estimates.client_estimates(daily_df)).drop(
        "clients"
    )
