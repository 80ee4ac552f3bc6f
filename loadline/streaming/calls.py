"""Streaming monitors for the API call log.

Log records can arrive late or more than once. Each monitor's watermark trails the latest call seen
by ``lateness``. State behind the watermark is evicted, and calls that arrive behind it are dropped.
"""

from __future__ import annotations

import sys
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadline.folders import observe, staged
from loadline.functions.times import from_event_time, to_event_time, to_micros
from loadline.operators.joins import union_all
from loadline.reports.quota import CALL_COLUMNS, REPORT_QUOTA, Quota, quota_status
from loadline.session import set_conf_defaults
from loadline.sinks.batch_store import BatchWriter, Table
from loadline.sources.responses import HTTP_OK, has_failed
from loadline.streaming.base import StreamJob, TableFeed

THROTTLED_STATUS = 429

_CALL_SCHEMA = "call_id bigint, quota_key string, called_at timestamp_ntz"
# Aggregates per fetch run. Spark stores them in session state by position, in this order.
_RUN_MEASURES = (
    ("first_call", "timestamp_ntz", "min(called_at)"),
    ("last_call", "timestamp_ntz", "max(called_at)"),
    ("calls", "bigint", "count(*)"),
    ("report_calls", "bigint", "count_if(endpoint = 'report')"),
    ("failures", "bigint", f"count_if(status IS DISTINCT FROM {HTTP_OK})"),
)
_RUN_COLUMNS = ", ".join(f"{name} {data_type}" for name, data_type, _ in _RUN_MEASURES)
_RUN_SCHEMA = f"quota_key string, {_RUN_COLUMNS}"

_ENDPOINT_HEALTH = Table(
    "endpoint_health",
    """endpoint string, hour_start timestamp_ntz, calls bigint, failures bigint, throttled bigint,
    mean_ms double, max_ms bigint""",
    ("endpoint", "hour_start"),
)
_QUOTA_STATUS = Table(
    "quota_status",
    f"{_CALL_SCHEMA}, calls bigint, remaining bigint, overloaded boolean, retry_at timestamp_ntz",
    compacted=False,
)
_LAST_WINDOW = Table("last_window", _CALL_SCHEMA, compacted=False)


def compute_watermark_delay(call_log: DataFrame) -> timedelta:
    """Return a watermark delay that drops no calls when the log is read in ``logged_at`` order."""
    delay = to_micros(F.col("logged_at")) - to_micros(F.col("called_at"))
    (delay_range,) = call_log.agg(F.max(delay) - F.min(delay)).first()
    return timedelta(microseconds=delay_range or 0, seconds=1)


def _format_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def _with_watermark(stream: DataFrame, lateness: timedelta) -> DataFrame:
    events = stream.withColumn("event_time", to_event_time(F.col("called_at")))
    return events.withWatermark("event_time", _format_interval(lateness))


def _deduplicate_calls(stream: DataFrame, lateness: timedelta) -> DataFrame:
    return _with_watermark(stream, lateness).dropDuplicates(["call_id", "event_time"])


class EndpointHealthMonitor(TableFeed):
    """Track calls, failures and response times per endpoint and hour, updated every micro-batch."""

    source, arrival = "api_calls", "logged_at"
    tables = (_ENDPOINT_HEALTH,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, lateness: timedelta) -> None:
        super().__init__(spark, folder)
        self._lateness = lateness

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            _deduplicate_calls(stream, self._lateness)
            .groupBy("endpoint", F.window("event_time", "1 hour"))
            .agg(
                F.count("*").alias("calls"),
                F.count_if(has_failed()).alias("failures"),
                F.count_if(F.col("status") == THROTTLED_STATUS).alias("throttled"),
                F.avg("elapsed_ms").alias("mean_ms"),
                F.max("elapsed_ms").alias("max_ms"),
            )
            .withColumn("hour_start", from_event_time(F.col("window.start")))
        )


class FetchRunMonitor(StreamJob):
    """Sessionize each account's calls into runs, splitting on inactivity longer than ``gap``.

    A run is written once late calls can no longer extend it or merge it with the next run.
    """

    source, arrival = "api_calls", "logged_at"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: timedelta,
        gap: timedelta = timedelta(minutes=15),
    ) -> None:
        super().__init__(spark, folder)
        self._lateness, self._gap = lateness, gap
        self._closed_runs = f"{folder}/fetch_runs"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Merge sessions locally so that a busy account shuffles a few runs instead of every call.
        local_merge_conf = (
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
        )
        set_conf_defaults(stream.sparkSession, {local_merge_conf: "true"})
        runs = (
            _deduplicate_calls(stream, self._lateness)
            .groupBy(
                "quota_key", F.session_window("event_time", _format_interval(self._gap))
            )
            .agg(
                *(F.expr(aggregate).alias(name) for name, _, aggregate in _RUN_MEASURES)
            )
            .drop("session_window")
        )
        return runs.writeStream.format("parquet").option("path", self._closed_runs)

    def closed_runs(self) -> DataFrame:
        """Return the finalized runs."""
        return self.spark.read.schema(_RUN_SCHEMA).parquet(self._closed_runs)

    def open_runs(self) -> DataFrame:
        """Return the runs still open in the state store as of the last micro-batch."""
        session_field = "session struct<start: timestamp, end: timestamp>"
        run_struct = F.col("value").cast(
            f"struct<quota_key string, {session_field}, {_RUN_COLUMNS}>"
        )
        return (
            self._held_state()
            .select(run_struct.alias("run"))
            .select("run.*")
            .drop("session")
        )

    def result(self) -> DataFrame:
        if not self._has_run():
            return self.spark.createDataFrame([], _RUN_SCHEMA)
        return union_all([self.closed_runs(), self.open_runs()])


class QuotaMonitor(TableFeed):
    """Write each call's quota status exactly once, after the watermark passes the call.

    Calls are buffered in streaming state, keyed by call ID, until then. This deduplicates them,
    emits them in event-time order and avoids skew by spreading a busy account across partitions.
    Emitted calls are passed to the batch operator along with those of the preceding quota window.
    """

    source, arrival = "api_calls", "logged_at"
    tables = (_QUOTA_STATUS, _LAST_WINDOW)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: timedelta,
        quota: Quota = REPORT_QUOTA,
    ) -> None:
        super().__init__(spark, folder)
        self._lateness, self._quota = lateness, quota

    def prepare(self, stream: DataFrame) -> DataFrame:
        quota_calls = stream.filter(F.col("endpoint") == self._quota.endpoint)
        return (
            _with_watermark(quota_calls, self._lateness)
            .groupBy(*CALL_COLUMNS, "event_time")
            .count()
        )

    def apply(self, batch: DataFrame, write: BatchWriter) -> None:
        call_micros = to_micros(F.col("called_at"))
        emitted_calls, observation = observe(
            batch.select(*CALL_COLUMNS), latest=F.max(call_micros)
        )
        with staged(self.spark, emitted_calls) as new_calls:
            latest_micros = observation.get["latest"]
            if latest_micros is None:
                return
            previous_calls = self.store.read_latest_write(_LAST_WINDOW)
            calls = union_all(
                [new_calls.withColumn("is_new", F.lit(True)), previous_calls]
            )
            write(
                {
                    _QUOTA_STATUS: quota_status(calls, self._quota).filter("is_new"),
                    _LAST_WINDOW: calls.filter(
                        call_micros >= latest_micros - self._quota.micros
                    ),
                }
            )

    def close(self) -> None:
        """Flush the buffered calls at the end of the log. No further batches can be applied."""
        if self._has_run():
            self._apply_once(self._held_state().select("key.*"), batch_id=sys.maxsize)
