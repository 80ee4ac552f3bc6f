"""Base classes for streaming jobs, covering startup, catch-up and backfill from a stored table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from datetime import datetime
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loadline.folders import create_marker, list_directory
from loadline.functions.times import time_literal
from loadline.sinks.batch_store import (
    DEFAULT_NUM_BUCKETS,
    COMPACTION_INTERVAL,
    BatchStore,
    BatchWriter,
    Table,
)
from loadline.sources.tables import SCHEMAS

BACKFILL_BATCHES = 3


class StreamJob(ABC):
    """A streaming job that reads Parquet files from an input directory.

    Its checkpoint and tables are stored in ``folder``. It can be stopped at any time; a new
    instance on the same folder resumes from the checkpoint without data loss or duplicates.
    """

    source: ClassVar[str]
    """Name of the source table whose rows arrive in the input directory."""

    arrival: ClassVar[str]
    """Name of the source table's arrival timestamp column."""

    buckets: ClassVar[int] = DEFAULT_NUM_BUCKETS
    """Number of buckets a new job uses for the tables it queries in each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's query over a source stream, with its sink and output mode set."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's result table."""

    def start(
        self, input_dir: str, files_per_batch: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start streaming from ``input_dir``. Extra keywords go to ``DataStreamWriter.trigger``."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = self.writer(reader.parquet(input_dir))
        writer = writer.option("checkpointLocation", self._checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process all new files in ``input_dir``, then stop."""
        self.start(input_dir, files_per_batch, availableNow=True).awaitTermination()

    def backfill(
        self, source_df: DataFrame, deliveries: int = BACKFILL_BATCHES
    ) -> None:
        """Replay a stored table in arrival order as ``deliveries`` chunks, stopping after each.

        An interrupted backfill resumes at the first unwritten chunk. It raises ``ValueError`` if
        the input has changed; ingest later rows from an input directory with :meth:`catch_up`.
        """
        arrival_time = F.col(self.arrival)
        row_hash = F.xxhash64("*").cast("decimal(38, 0)")
        aggregates = (
            F.min(arrival_time),
            F.max(arrival_time),
            F.count("*"),
            F.sum(row_hash),
        )
        start, end, *content_stats = source_df.agg(*aggregates).first()
        self._bind_backfill_to("_".join(map(str, [*content_stats, deliveries])))
        for index, chunk in enumerate(
            _split_by_time_range(source_df, arrival_time, start, end, deliveries)
        ):
            chunk_dir = f"{self.folder}/backfill/delivery-{index}"
            if "_SUCCESS" not in list_directory(self.spark, chunk_dir):
                chunk.write.mode("overwrite").parquet(chunk_dir)
            self.catch_up(f"{self.folder}/backfill/delivery-*")

    def _bind_backfill_to(self, fingerprint: str) -> None:
        stored_fingerprints = list_directory(
            self.spark, f"{self.folder}/backfill/input"
        )
        if not stored_fingerprints:
            create_marker(self.spark, f"{self.folder}/backfill/input/{fingerprint}")
        elif stored_fingerprints != [fingerprint]:
            raise ValueError(
                f"{self.folder} was backfilled from other rows; backfill into a new folder, or "
                "follow an inbox that holds only the new rows"
            )

    def _has_run(self) -> bool:
        """Return whether any micro-batch has been committed, meaning there is state to read."""
        return any(
            name.isdigit()
            for name in list_directory(self.spark, f"{self._checkpoint}/commits")
        )

    def _held_state(self) -> DataFrame:
        """Read the ``key`` and ``value`` rows from the last stateful operator's state store."""
        return self.spark.read.format("statestore").load(self._checkpoint)

    @property
    def _checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"


class TableFeed(StreamJob):
    """A job that applies each micro-batch, exactly once, to the tables of a batch store."""

    tables: ClassVar[tuple[Table, ...]]
    """The job's result table, followed by its internal tables."""

    output_mode: ClassVar[str] = "append"

    compact_every: ClassVar[int] = COMPACTION_INTERVAL
    """Number of batches between compactions. Increase it if tables are much larger than batches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = BatchStore(
            spark, folder, self.tables, self.compact_every, self.buckets
        )

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that produce the micro-batches."""

    def apply(self, batch: DataFrame, write: BatchWriter) -> None:
        """Write a micro-batch's changes. By default, merge its rows into the result table."""
        write({self.tables[0]: batch})

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        prepared = self.prepare(stream)
        return prepared.writeStream.outputMode(self.output_mode).foreachBatch(
            self._apply_once
        )

    def result(self) -> DataFrame:
        return self.store.read(self.tables[0])

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.has_applied(batch_id):
            # Already applied to the tables, but Spark only commits its state if the batch executes.
            batch.write.format("noop").mode("append").save()
            return
        with self.store.batch(batch_id) as write:
            self.apply(batch, write)


def _split_by_time_range(
    df: DataFrame,
    time_col: Column,
    start: datetime | None,
    end: datetime | None,
    num_chunks: int,
) -> Iterator[DataFrame]:
    """Split ``df`` into ``num_chunks`` equal-width ranges of ``time_col``."""
    if start is not None:
        for index in range(1, num_chunks):
            boundary = time_literal(start + (end - start) * index // num_chunks)
            yield df.filter(time_col < boundary)
            df = df.filter(time_col >= boundary)
    yield df
