"""Exact quantiles computed from value frequencies.

Hours are recorded in quarter-hours and delays in whole days, so cardinality is low even in a very
large group. Counting the values uses partial aggregation, and only the counts are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Return one row per group and non-null ``value``, ready to aggregate with :func:`quantile`.

    ``frequency`` counts the rows with that value and ``below`` those with a smaller one. ``size``
    and ``mean`` describe the whole group.
    """
    window = Window.partitionBy(*group_cols).orderBy("value")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = F.sum("frequency").over(full_window)
    return (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value.alias("value"))
        .agg(F.count("*").alias("frequency"))
        .withColumns(
            {
                "below": F.sum("frequency").over(running_window) - F.col("frequency"),
                "size": size,
                "mean": F.sum(F.col("value") * F.col("frequency")).over(full_window)
                / size,
            }
        )
    )


def quantile(q: float) -> Column:
    """Return a group's ``q`` quantile, linearly interpolated at sorted index ``q * (size - 1)``."""
    index = q * (F.col("size") - 1)
    lower = F.max(F.when(F.col("below") <= F.floor(index), F.col("value")))
    upper = F.max(F.when(F.col("below") <= F.ceil(index), F.col("value")))
    return lower + (upper - lower) * F.max(index - F.floor(index))


def sample_stddev() -> Column:
    """Return a group's sample standard deviation, or null if it has a single observation."""
    sum_of_squares = F.sum(F.col("frequency") * (F.col("value") - F.col("mean")) ** 2)
    return F.sqrt(F.try_divide(sum_of_squares, F.max("size") - 1))
