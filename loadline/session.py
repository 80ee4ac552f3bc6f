"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Streaming state grows with key cardinality, so store it on disk rather than on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Repetitive text and JSON compress 20:1, so a megabyte here is far more work than Spark's defaults
# assume. These settings let small inputs use all cores and have no effect on large ones.
SMALL_TASKS_CONF = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Query plans have many stages and are rebuilt for every batch. These can only be set at startup.
FAST_PLANNING_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the jobs' SparkSession. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("loadline").config(
        map={**FAST_PLANNING_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_conf_defaults(spark, ROCKSDB_STATE_CONF)
    return spark


def tune_partitioning(spark: SparkSession) -> None:
    """Default to :data:`SMALL_TASKS_CONF` and, in local mode, one shuffle partition per core."""
    set_conf_defaults(spark, SMALL_TASKS_CONF)
    if is_local(spark):
        num_cores = str(spark.sparkContext.defaultParallelism)
        set_conf_defaults(spark, {"spark.sql.shuffle.partitions": num_cores})


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def set_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Set each Spark config value unless the cluster or the caller has already set it."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that is expensive relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
