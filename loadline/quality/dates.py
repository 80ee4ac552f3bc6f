"""Validate date strings before planning, since the plan treats malformed dates as null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.functions.times import has_zone, month_first_time, wall_clock
from loadline.operators.joins import union_all
from loadline.sources.conform import DATE_TEXT_COLUMNS


def classify_dates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per date value, with ``column_name``, ``text``, ``form`` and ``time``.

    ``form`` is the detected format: ``missing``, ``zoned``, ``plain``, ``month_first`` or
    ``malformed``. Each row also includes its ``table_name`` and the full ``source_row`` as JSON.
    """
    return union_all(_classify_table_dates(name, df) for name, df in tables.items())


def _classify_table_dates(table_name: str, df: DataFrame) -> DataFrame:
    date_columns = list(DATE_TEXT_COLUMNS[table_name])
    text = F.col("text")
    standard = F.col("standard")
    month_first = F.col("month_first")
    date_format = (
        F.when(text.isNull() | (text == ""), "missing")
        .when(standard.isNotNull(), F.when(has_zone(text), "zoned").otherwise("plain"))
        .when(month_first.isNotNull(), "month_first")
        .otherwise("malformed")
    )
    return (
        df.select(F.struct("*").alias("source_row"), *date_columns)
        .unpivot("source_row", date_columns, "column_name", "text")
        .withColumns(
            {"standard": wall_clock(text), "month_first": month_first_time(text)}
        )
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "text",
            date_format.alias("form"),
            F.coalesce(standard, month_first).alias("time"),
            F.to_json("source_row").alias("source_row"),
        )
    )


def filter_malformed_dates(classified: DataFrame) -> DataFrame:
    """Return the unparseable date values, each with the source row that needs correcting."""
    return classified.filter(F.col("form") == "malformed").drop("form", "time")


def summarize_date_formats(classified: DataFrame) -> DataFrame:
    """Return the value count and timestamp range for each column and date format."""
    return classified.groupBy("column_name", "form").agg(
        F.count("*").alias("value_count"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )
