"""Exactly-once appends and upserts on plain Parquet for incremental jobs.

Each batch writes only its changes to a new directory (a "part") under each table, then creates a
commit marker. Readers see only committed parts, so an interrupted batch is invisible and can be
retried, and a redelivered batch is detected. Updates are merged on read, and periodic compaction
keeps that cheap. Files are never overwritten or deleted; :meth:`BatchStore.expired` lists the paths
that a storage retention policy can safely remove.

Tables used for key lookups are partitioned, and partition pruning limits file listing and scanning
to the partitions of the requested keys.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadline.folders import create_marker, list_directory
from loadline.operators.joins import lookup
from loadline.operators.ordering import first_per_group
from loadline.session import run_concurrently

COMPACTION_INTERVAL = 256
DEFAULT_NUM_BUCKETS = 16
PARTITION_COLUMN = "_partition"


@dataclass(frozen=True)
class Table:
    """Definition of a table in a :class:`BatchStore`.

    Attributes:
        keys: Upsert key columns. A table without keys is append-only.
        replaced_by: Tombstone table. If set, the keys identify groups of rows, and a batch replaces
            or deletes a group by writing the group's keys to the tombstone table.
        compacted: Whether to compact the table. Disable if batches never read it in full.
        bucketed_by: Columns used to hash-partition the table.
        by_month_of: Timestamp column used to partition the table by month instead.
        rebalanced: Whether to rebalance before writing. Disable if a shuffle already distributes
            the rows evenly. Each task then writes a file to every partition it has rows for.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    replaced_by: Table | None = None
    compacted: bool = True
    bucketed_by: tuple[str, ...] = ()
    by_month_of: str | None = None
    rebalanced: bool = True

    def partition(self, buckets: int) -> Column | None:
        """Return the partition id expression, or None if the table is unpartitioned."""
        if self.by_month_of:
            return F.coalesce(
                100 * F.year(self.by_month_of) + F.month(self.by_month_of), F.lit(0)
            )
        return (
            F.pmod(F.xxhash64(*self.bucketed_by), buckets) if self.bucketed_by else None
        )


# Writes a batch to several tables concurrently and returns DataFrames over the written files.
# For partitioned tables these include PARTITION_COLUMN; filter on it for partition pruning.
BatchWriter = Callable[[Mapping[Table, DataFrame]], list[DataFrame]]


@dataclass(frozen=True)
class BatchStore:
    """Tables under one directory, updated atomically one batch at a time by a single writer.

    Scale ``buckets`` with table size. It applies only to new stores; existing ones keep theirs.
    """

    spark: SparkSession
    folder: str
    tables: Sequence[Table]
    compact_every: int = COMPACTION_INTERVAL
    buckets: int = DEFAULT_NUM_BUCKETS

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the batch was committed. Reliable only until its marker expires."""
        return batch_id in self._marked("batch")

    def last_batch(self) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        return max(self._marked("batch"), default=-1)

    @contextmanager
    def batch(self, batch_id: int) -> Iterator[BatchWriter]:
        """Yield a batch writer and commit its writes atomically if the block succeeds."""
        if batch_id <= self.last_batch():
            raise ValueError(f"batch ids start at 0 and must rise; {batch_id} does not")
        if not self._marked("buckets"):
            create_marker(self.spark, f"{self.folder}/_applied/buckets-{self.buckets}")
        part = _unique_part_name("batch", batch_id)
        yield partial(self._write_all, part, batch_id)
        create_marker(self.spark, f"{self.folder}/_applied/{part}")
        if len(self._since_compaction()) >= self.compact_every:
            self.compact()

    def read(self, table: Table, only: DataFrame | None = None) -> DataFrame:
        """Read the table's current state, optionally filtered to the keys in ``only``."""
        if table.replaced_by:
            return self._current_groups(table, only).drop("batch_id")
        df = self._log(table, self._touched(table, only), only)
        if table.keys:
            df = first_per_group(df, table.keys, [F.desc("batch_id")])
        return df.drop("batch_id")

    def partitions(self, table: Table) -> set[int]:
        """Return the ids of non-empty partitions, parsed from their directory names."""
        return set(self._partition_folders(table).values())

    def read_partitions(
        self, table: Table, partition_ids: Collection[int]
    ) -> DataFrame:
        """Read the given partitions of an append-only table."""
        if table.keys:
            raise ValueError(f"rows of {table.name} replace each other, so use read")
        paths = [
            path
            for path, n in self._partition_folders(table).items()
            if n in partition_ids
        ]
        return self._scan(table, paths).drop("batch_id")

    def read_latest_write(self, table: Table) -> DataFrame:
        """Read the rows from the last batch that wrote to the table."""
        parts = self._written(table, list(self._marked("batch").values()))
        return self._scan(table, parts[-1:]).drop("batch_id")

    def compact(self) -> None:
        """Rewrite each table with compaction enabled as one part, dropping superseded rows."""
        if self._since_compaction():
            last_id = self.last_batch()
            part = _unique_part_name("whole", last_id)
            self._write_all(
                part, last_id, {t: self.read(t) for t in self.tables if t.compacted}
            )
            create_marker(self.spark, f"{self.folder}/_applied/{part}")

    def expired(self) -> list[str]:
        """List the directories and markers that can be deleted because no new read needs them."""
        last_id = self.last_batch()
        batch_parts = list(self._marked("batch").values())
        retained, paths = {*batch_parts[-1:], *self._marked("buckets").values()}, []
        for table in self.tables:
            live_parts = {
                *self._live_parts(table),
                *self._written(table, batch_parts)[-1:],
            }
            parts = (
                set(list_directory(self.spark, f"{self.folder}/{table.name}"))
                - live_parts
            )
            paths += [
                f"{table.name}/{part}"
                for part in parts
                if _parse_batch_id(part) <= last_id
            ]
            retained |= live_parts
        markers = set(list_directory(self.spark, f"{self.folder}/_applied")) - retained
        paths += [
            f"_applied/{marker}"
            for marker in markers
            if _parse_batch_id(marker) <= last_id
        ]
        return sorted(f"{self.folder}/{path}" for path in paths)

    def _since_compaction(self) -> list[str]:
        compacted_id = max(self._marked("whole"), default=-1)
        return [
            part
            for batch_id, part in self._marked("batch").items()
            if batch_id > compacted_id
        ]

    def _live_parts(self, table: Table) -> list[str]:
        if not table.compacted:
            return list(self._marked("batch").values())
        return [*list(self._marked("whole").values())[-1:], *self._since_compaction()]

    def _partition(self, table: Table) -> Column | None:
        return table.partition(max(self._marked("buckets"), default=self.buckets))

    def _current_groups(self, table: Table, only: DataFrame | None) -> DataFrame:
        """Return rows not superseded by a later batch. Rows from the last batch skip the join."""
        parts = self._touched(table, only)
        last_id = self.last_batch()
        older_df = self._log(
            table, [p for p in parts if _parse_batch_id(p) < last_id], only
        )
        latest_df = self._log(
            table, [p for p in parts if _parse_batch_id(p) >= last_id], only
        )
        tombstones_df = self._log(
            table.replaced_by, self._touched(table.replaced_by, only), only
        )
        versions_df = tombstones_df.groupBy(*table.keys).agg(
            F.max("batch_id").alias("replaced_in")
        )
        is_current = F.col("batch_id") >= F.coalesce("replaced_in", "batch_id")
        current_df = (
            lookup(older_df, versions_df, table.keys)
            .filter(is_current)
            .drop("replaced_in")
        )
        return current_df.unionByName(latest_df)

    def _log(
        self, table: Table, parts: Sequence[str], only: DataFrame | None
    ) -> DataFrame:
        df = self._scan(table, parts)
        if only is None:
            return df
        return lookup(df, only, only.columns, "left_semi", match_nulls=True)

    def _touched(self, table: Table, only: DataFrame | None) -> list[str]:
        partition_expr = self._partition(table)
        if partition_expr is None or only is None:
            return self._written(table, self._live_parts(table))
        dirs = self._partition_folders(table)
        target_ids = (
            {n for (n,) in only.select(partition_expr).distinct().collect()}
            if dirs
            else ()
        )
        return [path for path, n in dirs.items() if n in target_ids]

    def _partition_folders(self, table: Table) -> dict[str, int]:
        return {
            f"{part}/{name}": int(match[1])
            for part in self._written(table, self._live_parts(table))
            for name in list_directory(self.spark, f"{self.folder}/{table.name}/{part}")
            if (match := re.fullmatch(rf"{PARTITION_COLUMN}=(-?\d+)", name))
        }

    def _scan(self, table: Table, parts: Sequence[str]) -> DataFrame:
        paths = [f"{self.folder}/{table.name}/{part}" for part in parts]
        reader = self.spark.read.schema(f"{table.schema}, batch_id bigint")
        df = reader.parquet(*paths, recursiveFileLookup=True)
        return df if paths else df.limit(0)

    def _write_all(
        self, part: str, batch_id: int, changes: Mapping[Table, DataFrame]
    ) -> list[DataFrame]:
        def write(table: Table, df: DataFrame) -> DataFrame:
            conformed_df = df.to(StructType.fromDDL(table.schema))
            batch_df = conformed_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            writer = batch_df.write
            schema = table.schema
            partition_expr = self._partition(table)
            if partition_expr is not None:
                partitioned_df = batch_df.withColumn(PARTITION_COLUMN, partition_expr)
                if table.rebalanced:
                    partitioned_df = partitioned_df.hint("rebalance", PARTITION_COLUMN)
                sorted_df = partitioned_df.sortWithinPartitions(
                    PARTITION_COLUMN, *table.keys
                )
                writer = sorted_df.write.partitionBy(PARTITION_COLUMN)
                schema = f"{schema}, {PARTITION_COLUMN} int"
            path = f"{self.folder}/{table.name}/{part}"
            writer.parquet(path)
            return self.spark.read.schema(schema).parquet(path)

        return run_concurrently(
            self.spark, [partial(write, *change) for change in changes.items()]
        )

    def _written(self, table: Table, parts: Sequence[str]) -> list[str]:
        existing_parts = set(list_directory(self.spark, f"{self.folder}/{table.name}"))
        return [part for part in parts if part in existing_parts]

    def _marked(self, kind: str) -> dict[int, str]:
        """Return the marker names of the given kind, keyed by batch id in ascending order."""
        names = list_directory(self.spark, f"{self.folder}/_applied")
        return dict(
            sorted((_parse_batch_id(n), n) for n in names if n.startswith(kind))
        )


def _parse_batch_id(name: str) -> int:
    return int(name.split("-")[1])


def _unique_part_name(kind: str, batch_id: int) -> str:
    """Generate a directory name unique to this batch attempt."""
    return f"{kind}-{batch_id}-{uuid.uuid4().hex[:12]}"
