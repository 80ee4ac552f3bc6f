"""Change detection across successive fetches of a project's tasks.

Both functions take all decoded ``tasks`` responses. Failed responses are ignored, so they never
produce a change or open or close a validity interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadline.operators.joins import lookup
from loadline.operators.ordering import find_gaps_and_islands, top_k, with_offsets
from loadline.plans.capacity import TASK_KEY_COLUMNS
from loadline.sources import conform, records, responses

TRACKED_COLUMNS = ("task_name", "plan_start", "plan_complete")

_NEW, _OLD = 1, 2


def detect_task_changes(decoded_df: DataFrame) -> DataFrame:
    """Find tasks ``added``, ``removed`` or ``changed`` between each project's last two responses.

    Duplicate keys within a response resolve to the first record. Dates are compared as timestamps.
    """
    latest_two_df = (
        top_k(
            responses.get_valid_responses(decoded_df),
            ["request_key"],
            [responses.version().desc()],
            _OLD,
        )
        .withColumn("versions", F.count("*").over(Window.partitionBy("request_key")))
        .filter(F.col("versions") == 2)
    )

    def get_tracked_values(rank: int) -> Column:
        return F.min_by(
            F.struct(*TRACKED_COLUMNS),
            F.when(F.col("place") == rank, F.col("position")),
        )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    snapshots = {"old": old, "new": new}
    value_columns = [
        snapshots[prefix][name].alias(f"{prefix}_{name}")
        for name in TRACKED_COLUMNS
        for prefix in snapshots
    ]
    return (
        conform.conform_tasks(records.flatten(latest_two_df, "tasks", "place"))
        .filter(F.col("task_key").isNotNull())
        .groupBy(F.col("request_key").alias("source_project"), "task_key")
        .agg(
            get_tracked_values(_OLD).alias("old"), get_tracked_values(_NEW).alias("new")
        )
        .filter(~old.eqNullSafe(new))
        .select(*TASK_KEY_COLUMNS, change_type.alias("change"), *value_columns)
    )


def build_assignment_history(decoded_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per assignment and run of consecutive project versions.

    ``valid_to`` is the fetch time of the first version without the assignment, or null if it is
    still current. If responses share a fetch time, only the highest id counts as a version.
    """
    valid_df = decoded_df.filter(responses.is_valid_response())
    fetches = valid_df.groupBy(
        F.col("request_key").alias("source_project"), "fetched_at"
    ).agg(F.max("response_id").alias("response_id"))
    versions = with_offsets(fetches, ["source_project"], ["fetched_at"], F.lit(1))

    assignments = records.task_assignments(valid_df, "response_id").dropna()
    versioned_df = lookup(
        assignments, versions.select("response_id", "offset"), ["response_id"], "inner"
    )
    intervals = find_gaps_and_islands(
        versioned_df, [*TASK_KEY_COLUMNS, "user_name"], F.col("offset")
    ).filter("held")
    for offset_col, timestamp_col in (("start", "valid_from"), ("stop", "valid_to")):
        fetch_times = versions.withColumnsRenamed(
            {"offset": offset_col, "fetched_at": timestamp_col}
        )
        intervals = lookup(
            intervals, fetch_times.drop("response_id"), ["source_project", offset_col]
        )
    return intervals.select(*TASK_KEY_COLUMNS, "user_name", "valid_from", "valid_to")
