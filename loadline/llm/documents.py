"""Helpers for reading document tables and joining operator results back to them.

A document table has an integer ``doc_id``, a ``text`` and any other columns. Unless an operator
documents otherwise:

* it returns every input row once, with its own columns added; empty input gives empty output;
* other columns pass through, except that a result column overwrites one of the same name;
* null text is treated as empty, and text of any length is processed without truncation;
* ids may be null or duplicated, and rows with the same id and text get the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.folders import materialize, materialize_with_metrics, staged
from loadline.session import tune_partitioning

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
MAX_BROADCAST_ROWS = 1_000_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Tune the session's partitioning and read ``<name>.parquet`` from ``data_dir``."""
    tune_partitioning(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a non-null join key from the id and text hash, distinguishing texts that share an id."""
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(KEY_TYPE)


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only each document's ``key`` and ``text``, to avoid column name collisions."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results``, which must have at most one row per ``key``, onto ``docs``."""
    key_col = temp_column_name()
    struct_col = temp_column_name()
    result_cols = [name for name in results.columns if name != "key"]
    packed = results.select(
        F.col("key").alias(key_col), F.struct(*result_cols).alias(struct_col)
    )
    joined = docs.withColumn(key_col, document_key()).join(
        disable_broadcast(packed), key_col, "left"
    )
    return _flatten_struct(joined, struct_col).drop(key_col)


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row.

    Spark inlines an expression into every filter on its result, but not through a generator.
    """
    struct_col = temp_column_name()
    return _flatten_struct(
        docs.withColumn(struct_col, F.explode(F.array(struct_expr))), struct_col
    )


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and have Spark clean up the shuffle files."""
    with _override_conf(rows.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows)


@contextmanager
def set_aside(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a large table with zstd compression and shuffle cleanup, deleting it on exit."""
    spark = rows.sparkSession
    with ExitStack() as stack:
        with _override_conf(spark, SHUFFLE_CLEANUP_CONF, "true"), _override_conf(
            spark, PARQUET_CODEC_CONF, "zstd"
        ):
            staged_df = stack.enter_context(staged(spark, rows))
        yield staged_df


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so a table that grows with the corpus gets one plan at any size."""
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a table of narrow rows and add a broadcast hint if it has at most ``max_rows``."""
    materialized, metrics = materialize_with_metrics(df, rows=F.count("*"))
    return F.broadcast(materialized) if metrics["rows"] <= max_rows else materialized


def join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``df`` to ``texts`` on ``key``. If ``df`` is small, only matching texts are shuffled."""
    matched_texts = texts.join(broadcast_if_small(df.select("key")), "key", "left_semi")
    return matched_texts.join(disable_broadcast(df), "key")


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _flatten_struct(rows: DataFrame, struct_col: str) -> DataFrame:
    field_names = rows.schema[struct_col].dataType.names
    return rows.withColumns(
        {name: F.col(struct_col)[name] for name in field_names}
    ).drop(struct_col)
