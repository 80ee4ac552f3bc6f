"""Audit the request log against the service's rate limit. The quota is advisory, not enforced."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadline.functions.times import from_micros, to_micros
from loadline.operators.joins import lookup, union_all

CALL_COLUMNS = ("call_id", "quota_key", "called_at")

_SLICES_PER_WINDOW = 100


@dataclass(frozen=True)
class Quota:
    """Rate limit: ``limit`` or more ``endpoint`` calls in any ``window`` overload an account."""

    endpoint: str = "report"
    limit: int = 5
    window: timedelta = timedelta(minutes=15)

    def __post_init__(self) -> None:
        if self.window <= timedelta(0) or self.window.microseconds:
            raise ValueError("the window must be a positive number of whole seconds")

    @property
    def micros(self) -> int:
        """The length of the window in microseconds."""
        return self.window // timedelta(microseconds=1)


REPORT_QUOTA = Quota()


def get_quota_calls(log_df: DataFrame, quota: Quota = REPORT_QUOTA) -> DataFrame:
    """Return the deduplicated calls that count towards the quota, regardless of status."""
    return (
        log_df.filter(F.col("endpoint") == quota.endpoint)
        .select(*CALL_COLUMNS)
        .distinct()
    )


def quota_status(calls_df: DataFrame, quota: Quota = REPORT_QUOTA) -> DataFrame:
    """Add the account's quota usage at call time to each distinct call.

    ``calls`` counts the account's calls in the trailing window, with both bounds inclusive.
    If the account is ``overloaded``, ``retry_at`` is when the oldest call leaves the window.
    """
    timestamped_df = calls_df.withColumn("instant", to_micros(F.col("called_at")))
    counts_df = _count_trailing_calls(timestamped_df, quota.micros)
    is_overloaded = F.col("calls") >= quota.limit
    return lookup(
        timestamped_df, counts_df, ["quota_key", "instant"], match_nulls=True
    ).select(
        *calls_df.columns,
        "calls",
        F.greatest(quota.limit - F.col("calls"), F.lit(0)).alias("remaining"),
        is_overloaded.alias("overloaded"),
        F.when(is_overloaded, from_micros(F.col("oldest") + quota.micros)).alias(
            "retry_at"
        ),
    )


def _count_trailing_calls(calls_df: DataFrame, window_micros: int) -> DataFrame:
    """Compute the trailing window's ``calls`` count and ``oldest`` call per account and timestamp.

    A range frame per account would skew a busy account into one task and re-aggregate the whole
    frame for every row. Instead, time is bucketed into slices. A window consists of the tail of
    its first slice, the full slices in between, and the head of its last slice. Each part is a
    running total within one slice, over distinct timestamps.
    """
    slice_micros = window_micros // _SLICES_PER_WINDOW
    counts_df = (
        calls_df.groupBy("quota_key", "instant")
        .agg(F.count("*").alias("arrived"))
        .withColumn("phase", F.pmod("instant", F.lit(slice_micros)))
        .withColumn("slice", F.expr(f"(instant - phase) DIV {slice_micros}"))
    )
    expiring_df = counts_df.select(
        "quota_key",
        (F.col("slice") + _SLICES_PER_WINDOW).alias("slice"),
        "phase",
        F.col("arrived").alias("held"),
        F.col("instant").alias("held_since"),
    )
    # This window runs over one row per slice, so its partition size is bounded by the time range.
    full_slices_window = (
        Window.partitionBy("quota_key")
        .orderBy("slice")
        .rangeBetween(1 - _SLICES_PER_WINDOW, -1)
    )
    full_slices_df = (
        counts_df.groupBy("quota_key", "slice")
        .agg(F.sum("arrived").alias("arrived"), F.min("instant").alias("instant"))
        .select(
            "quota_key",
            "slice",
            F.lit(slice_micros).alias("phase"),
            F.sum("arrived").over(full_slices_window).alias("held"),
            F.min("instant").over(full_slices_window).alias("held_since"),
        )
    )
    slice_window = Window.partitionBy("quota_key", "slice")
    asc_window = slice_window.orderBy("phase")
    desc_window = slice_window.orderBy(F.desc("phase"))
    carryover_count = F.coalesce(F.sum("held").over(desc_window), F.lit(0))
    oldest = F.least(
        F.min("held_since").over(desc_window), F.min("instant").over(asc_window)
    )
    return (
        union_all([counts_df, expiring_df, full_slices_df])
        .select(
            "quota_key",
            "instant",
            (F.sum("arrived").over(asc_window) + carryover_count).alias("calls"),
            oldest.alias("oldest"),
        )
        .filter(F.col("instant").isNotNull())
    )
