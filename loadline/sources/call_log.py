"""Log the library's own API requests using the ``api_calls`` table schema."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.folders import list_directory
from loadline.functions.times import time_literal
from loadline.sources.responses import REQUEST_KEY_COLUMNS
from loadline.sources.tables import SCHEMAS


def log_calls(responses_df: DataFrame, account: str, log_dir: str) -> DataFrame:
    """Append a call for each landed response to the log in ``log_dir`` and return the full log.

    The response id is used as the call id, and calls already in the log are skipped. This lets the
    next fetch backfill the calls of an interrupted one.
    """
    spark = responses_df.sparkSession
    reader = spark.read.schema(SCHEMAS["api_calls"])
    calls_df = responses_df.select(
        F.col("response_id").alias("call_id"),
        F.lit(account).alias("quota_key"),
        "endpoint",
        F.timestamp_add("MILLISECOND", -F.col("elapsed_ms"), "fetched_at").alias(
            "called_at"
        ),
        "status",
        "elapsed_ms",
        time_literal(datetime.now(timezone.utc).replace(tzinfo=None)).alias(
            "logged_at"
        ),
    )
    if list_directory(spark, log_dir):
        calls_df = calls_df.join(reader.parquet(log_dir), "call_id", "left_anti")
    calls_df.write.mode("append").parquet(log_dir)
    return reader.parquet(log_dir)


def join_request_outcomes(log_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Inner join logged calls to ``outcomes_df``, adding the request key and outcome."""
    lookup_df = outcomes_df.select(
        F.col("response_id").alias("call_id"), *REQUEST_KEY_COLUMNS, "outcome"
    )
    return log_df.join(lookup_df, ["call_id", "endpoint"])
