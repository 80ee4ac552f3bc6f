"""Hadoop file system helpers and materialization of intermediate DataFrames.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. These tables survive
executor loss, truncate the lineage of iterative jobs, support column pruning, and give the
optimizer accurate size statistics for choosing broadcast joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from loadline.session import is_local, run_concurrently

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode has a default."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loadline-"))
    return spark.sparkContext.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/loadline-{purpose}-{uuid.uuid4().hex}"


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    # Fetch all paths as one string; a Py4J call per path would cost far more than the listing.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [line.rsplit("/", 1)[-1] for line in listing.splitlines()]


def create_marker(spark: SparkSession, file: str) -> None:
    """Create an empty marker file. Fails if it exists, so two writers can't both succeed."""
    fs, path = _resolve_hadoop_path(spark, file)
    fs.create(path, False).close()


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``frame`` as a temporary Parquet table that is deleted on application exit."""
    spark = frame.sparkSession
    folder = new_checkpoint_path(spark, "scratch")
    materialized_df = _write_and_read(spark, frame, folder, partition_by)
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(path)
    return materialized_df


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` concurrently on independent DataFrames."""
    return run_concurrently(
        frames[0].sparkSession, [partial(materialize, frame) for frame in frames]
    )


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect table-level aggregate metrics during the write."""
    observed_df, observation = observe(frame, **aggregates)
    return materialize(observed_df), observation.get


def observe(frame: DataFrame, **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to ``frame``. They are available after it is written."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return frame.observe(observation, *metrics), observation


@contextmanager
def staged(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` for a ``with`` block, so long-running streams don't leak temp files."""
    folder = new_checkpoint_path(spark, "scratch")
    try:
        yield _write_and_read(spark, frame, folder)
    finally:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _write_and_read(
    spark: SparkSession, frame: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    frame.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
