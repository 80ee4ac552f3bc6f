"""Client estimates maintained incrementally from batches of time entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.effort import estimates
from loadline.effort.estimates import (
    CLIENT_ESTIMATE_KEYS,
    ESTIMATE_KEYS,
    NARROW_DAY_KEYS,
    TimesheetSource,
)
from loadline.folders import observe
from loadline.operators.joins import union_all
from loadline.sinks.batch_store import (
    DEFAULT_NUM_BUCKETS,
    PARTITION_COLUMN,
    BatchStore,
    Table,
)

# Maximum number of daily sums for which a batch's keys are cheap to broadcast.
FEW_SUMS = 10_000

# Each batch's contribution to each daily sum.
_DAILY_SUMS = Table(
    "daily_sums",
    """user_name string, task_name string, client_name string, work_date timestamp_ntz,
    work_high bigint, work_low bigint, hours double""",
    by_month_of="work_date",
    rebalanced=False,
)
_ESTIMATES = Table(
    "estimates",
    """user_name string, task_name string, client_name string, estimate double, days bigint,
    hours double""",
    CLIENT_ESTIMATE_KEYS,
    bucketed_by=CLIENT_ESTIMATE_KEYS,
)


class EstimateTable:
    """A persisted table of client estimates that matches a full recompute over all applied batches.

    The mean of daily sums is total hours divided by distinct days. Hours are additive, but a
    late-arriving entry adds a day only if no earlier batch counted it, so days are stored too.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_NUM_BUCKETS
    ) -> None:
        self.store = BatchStore(
            spark, folder, [_DAILY_SUMS, _ESTIMATES], buckets=buckets
        )

    def apply(
        self, batch_id: int, entries: DataFrame, timesheets: TimesheetSource
    ) -> bool:
        """Apply a batch of entries. Skip it and return False if it was already applied."""
        if self.store.has_applied(batch_id):
            return False
        month = _DAILY_SUMS.partition(self.store.buckets)
        with self.store.batch(batch_id) as write:
            with estimates.MaterializedOwners.briefly(timesheets) as owners:
                daily_sums = estimates.aggregate_narrow_daily_hours(entries, owners)
                daily_sums, observation = observe(
                    daily_sums, count=F.count("*"), months=F.collect_set(month)
                )
                (daily_sums,) = write(
                    {_DAILY_SUMS: daily_sums.withColumnRenamed("actual_hours", "hours")}
                )
            write({_ESTIMATES: self._updated_estimates(daily_sums, **observation.get)})
        return True

    def estimates(self) -> DataFrame:
        """Return the ``estimate`` and its number of ``days`` per user, task name and client."""
        return self.store.read(_ESTIMATES).drop("hours")

    def _parts_by_key(self, daily_sums: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the hour and day deltas of a small batch, and the stored estimates for its keys."""
        existing_sums = self.store.read(
            _DAILY_SUMS, only=daily_sums.select(*NARROW_DAY_KEYS)
        )
        stored = self.store.read(
            _ESTIMATES, only=daily_sums.select(*CLIENT_ESTIMATE_KEYS).distinct()
        )
        return _deduplicate_day_counts(daily_sums, existing_sums), stored

    def _parts_by_month(
        self, daily_sums: DataFrame, months: list[int]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the hour and day deltas of a large batch, and all stored estimates.

        Filtering to the batch's keys is not worth the extra shuffle. In a month with no stored
        partition every day is new, so those days are counted without a deduplication shuffle.
        """
        existing_months = self.store.partitions(_DAILY_SUMS).intersection(months)
        existing_sums = self.store.read_partitions(_DAILY_SUMS, existing_months)
        in_existing_month = F.col(PARTITION_COLUMN).isin(existing_months)
        deduplicated = _deduplicate_day_counts(
            daily_sums.filter(in_existing_month), existing_sums
        )
        return union_all(
            [deduplicated, daily_sums.filter(~in_existing_month)]
        ), self.store.read(_ESTIMATES)

    def _updated_estimates(
        self, daily_sums: DataFrame, count: int, months: list[int]
    ) -> DataFrame:
        daily_sums = daily_sums.withColumn("days", F.lit(1))
        if count > FEW_SUMS:
            deltas, stored = self._parts_by_month(daily_sums, months)
        else:
            deltas, stored = self._parts_by_key(daily_sums)
        # Both sides have one row per key and are partitioned by it, so the join needs no shuffle.
        return (
            deltas.groupBy(*CLIENT_ESTIMATE_KEYS)
            .agg(F.sum("hours").alias("added_hours"), F.sum("days").alias("added_days"))
            .join(stored, list(CLIENT_ESTIMATE_KEYS), "left")
            .selectExpr(
                *CLIENT_ESTIMATE_KEYS,
                "ifnull(hours, 0) + added_hours AS hours",
                "ifnull(days, 0) + added_days AS days",
            )
            .withColumn("estimate", F.col("hours") / F.col("days"))
        )


def _deduplicate_day_counts(
    daily_sums: DataFrame, existing_sums: DataFrame
) -> DataFrame:
    """Return ``daily_sums`` with ``days`` set to 0 for keys already in ``existing_sums``."""
    already_counted = existing_sums.select(*NARROW_DAY_KEYS, F.lit(0).alias("days"))
    return (
        union_all([daily_sums, already_counted])
        .repartition(*ESTIMATE_KEYS)
        .groupBy(*NARROW_DAY_KEYS)
        .agg(F.sum("hours").alias("hours"), F.min("days").alias("days"))
        .filter(F.col("hours").isNotNull())
    )
