"""Streaming aggregates of time entries. Entries can arrive weeks late and are still counted."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadline.effort.estimates import MaterializedOwners, get_timesheet_owners
from loadline.folders import staged
from loadline.functions.hours import hours_or_zero
from loadline.functions.periods import half_month_start, period_number
from loadline.history.incremental import EstimateTable
from loadline.operators.joins import lookup, union_all
from loadline.sinks.batch_store import BatchWriter, Table
from loadline.streaming.base import StreamJob, TableFeed

_PERIOD_HOURS = Table(
    "period_hours",
    """user_name string, period_start date, entries bigint, hours double, late_entries bigint,
    late_hours double""",
    ("user_name", "period_start"),
    bucketed_by=("user_name", "period_start"),
)


class EstimateFeed(StreamJob):
    """Maintain client estimates over all time entries received so far.

    Estimates are a chained aggregation with no time bound, which a streaming query can't express,
    so each micro-batch is merged into an :class:`EstimateTable`. Timesheets are read once per
    instance, on its first micro-batch.
    """

    source, arrival = "time_entries", "entered_at"

    def __init__(
        self, spark: SparkSession, output_dir: str, timesheets: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self._timesheets = timesheets
        self._table = EstimateTable(spark, output_dir, self.buckets)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.drop("comments").writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self._table.estimates()

    @cached_property
    def _owners(self) -> MaterializedOwners:
        return MaterializedOwners.of(self._timesheets)

    def _apply(self, entries: DataFrame, batch_id: int) -> None:
        self._table.apply(batch_id, entries, self._owners)


class PeriodHoursFeed(TableFeed):
    """Aggregate total and late entry counts and hours per user and half-month period.

    An entry is late if it was saved after its period ended. Lateness is unbounded, so the totals
    are stored in the table rather than in streaming state.
    """

    source, arrival = "time_entries", "entered_at"
    tables = (_PERIOD_HOURS,)

    def __init__(
        self, spark: SparkSession, output_dir: str, timesheets: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self._owners = get_timesheet_owners(timesheets)

    def prepare(self, stream: DataFrame) -> DataFrame:
        work_date = F.col("work_date")
        is_late = period_number(F.col("entered_at")) > period_number(work_date)
        return stream.filter(work_date.isNotNull()).select(
            "timesheet_key",
            half_month_start(work_date).alias("period_start"),
            F.lit(1).alias("entries"),
            hours_or_zero().alias("hours"),
            is_late.cast("int").alias("late_entries"),
            F.when(is_late, hours_or_zero()).otherwise(0.0).alias("late_hours"),
        )

    def apply(self, batch: DataFrame, write: BatchWriter) -> None:
        sum_exprs = [
            F.sum(c).alias(c)
            for c in ("entries", "hours", "late_entries", "late_hours")
        ]
        # Pre-aggregate so the join sees only a few rows per timesheet, regardless of entry count.
        timesheet_totals = batch.groupBy("timesheet_key", "period_start").agg(
            *sum_exprs
        )
        with_owners = lookup(
            timesheet_totals, self._owners, ["timesheet_key"], match_nulls=True
        )
        keys = _PERIOD_HOURS.keys
        with staged(
            self.spark, with_owners.groupBy(*keys).agg(*sum_exprs)
        ) as increments:
            existing = self.store.read(_PERIOD_HOURS, only=increments.select(*keys))
            write(
                {
                    _PERIOD_HOURS: union_all([existing, increments])
                    .groupBy(*keys)
                    .agg(*sum_exprs)
                }
            )
