"""Audits of the rows and hours that pipeline stages drop or duplicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.effort.estimates import (
    CLIENT_ESTIMATE_KEYS,
    NARROW_DAY_KEYS,
    has_required_keys,
)
from loadline.functions.aggregates import total
from loadline.functions.hours import hours_or_zero, hours_or_null
from loadline.operators.joins import count_rows_by_key, union_all

# In priority order: an entry with several null keys is attributed to the first one listed.
DROP_CAUSES = (
    "user_name",
    "work_date",
    "project_number",
    "project_full_name",
    "client_name",
    "campaign_name",
    "task_key",
    "task_id",
    "task_name",
    "service_code",
    "service_description",
)


def stage_counts(
    employees: DataFrame, entry_groups: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return the ``row_count`` per ``stage``, counting all three estimation stages in one pass."""
    has_day_keys = has_required_keys(NARROW_DAY_KEYS)
    estimation_counts = (
        entry_groups.groupBy(*CLIENT_ESTIMATE_KEYS)
        .agg(F.sum("entries").alias("entries"), F.count_if(has_day_keys).alias("days"))
        .agg(
            total("entries").alias("named_entries"),
            total("days").alias("task_hours"),
            F.count_if(F.col("days") > 0).alias("estimates"),
        )
    )
    counts = [
        employees.agg(F.count("*").alias("employees")),
        estimation_counts,
        projects.agg(F.count("*").alias("projects")),
    ]
    return union_all(df.unpivot([], df.columns, "stage", "row_count") for df in counts)


def audit_dropped_hours(user_entries: DataFrame) -> DataFrame:
    """Total entries and hours by month and ``cause``: the null key that drops them, or ``kept``."""
    drop_causes = [F.when(F.col(key).isNull(), key) for key in DROP_CAUSES]
    return user_entries.groupBy(
        F.trunc("work_date", "month").alias("work_month"),
        F.coalesce(*drop_causes, F.lit("kept")).alias("cause"),
    ).agg(
        F.count("*").alias("entries"),
        F.count_if(hours_or_null().isNull()).alias("entries_without_hours"),
        F.sum(hours_or_zero()).alias("hours"),
    )


def audit_join(
    join_name: str, left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the unmatched rows and fan-out of a null-safe left join on ``keys``.

    The metrics are derived from per-key row counts, so even an exploding join is cheap to audit.
    """
    left_count = F.col("lefts")
    right_count = F.col("rights")
    return count_rows_by_key(left, right, keys).agg(
        F.lit(join_name).alias("link"),
        total(left_count).alias("left_rows"),
        total(F.when(right_count == 0, left_count)).alias("unmatched_left"),
        total(F.when(right_count > 1, left_count)).alias("multiplied_left"),
        total(F.when(left_count == 0, right_count)).alias("unmatched_right"),
        total(left_count * F.greatest(right_count, F.lit(1))).alias("result_rows"),
    )


def find_duplicate_entries(entries: DataFrame) -> DataFrame:
    """Return entries exported more than once, with their summed and most recently saved hours."""
    hours = hours_or_zero()
    return (
        entries.groupBy("entry_id")
        .agg(
            F.count("*").alias("copies"),
            F.sum(hours).alias("counted_hours"),
            F.max(F.struct("entered_at", hours.alias("hours")))["hours"].alias(
                "latest_hours"
            ),
            F.max("entered_at").alias("last_entered_at"),
            (F.min(hours) != F.max(hours)).alias("edited"),
        )
        .filter(F.col("copies") > 1)
    )
