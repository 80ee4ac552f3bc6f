"""An archive of raw task batches, with schema evolution as the service adds fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.folders import list_directory
from loadline.operators.joins import union_all
from loadline.sources import records, responses

_COMMON_COLUMNS = ("task_key", "task_name", "plan_start", "description")


def build_stored_batch(tasks: DataFrame) -> DataFrame:
    """Return the exported tasks as a batch named ``stored``."""
    return tasks.select(
        F.lit("stored").alias("batch"), "source_project", *_COMMON_COLUMNS
    )


def build_fetched_batches(decoded_df: DataFrame) -> DataFrame:
    """Flatten all valid ``tasks`` responses into batches named by fetch date."""
    return records.flatten(
        responses.get_valid_responses(decoded_df), "tasks", "fetched_at"
    ).select(
        F.col("fetched_at").cast("date").cast("string").alias("batch"),
        F.col("request_key").alias("source_project"),
        *_COMMON_COLUMNS,
        "priority",
        "perc_comp",
    )


def append_batches(batches: Sequence[DataFrame], folder: str) -> DataFrame:
    """Write complete batches to the table in ``folder`` and return it with the merged schema.

    The table is partitioned by ``batch``, and writing a batch again overwrites its partition.
    Existing files are not rewritten when columns are added; missing columns read as null.
    """
    spark = batches[0].sparkSession
    for batch_df in batches:
        writer = batch_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("batch").parquet(folder)
    # An empty batch writes no files, but its columns must still appear in the result schema.
    frames = [batch_df.limit(0) for batch_df in batches]
    if any(name.startswith("batch=") for name in list_directory(spark, folder)):
        archive_df = spark.read.option("mergeSchema", "true").parquet(folder)
        frames.append(archive_df.withColumn("batch", F.col("batch").cast("string")))
    return union_all(frames)
