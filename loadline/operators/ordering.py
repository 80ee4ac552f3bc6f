"""Order-dependent operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadline.folders import materialize
from loadline.operators.joins import union_all

_HELD, _FOLLOWS = 1, 2


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``place``.

    Spark optimizes a filter on the row number into a window group limit that also runs before the
    shuffle, so a skewed group shuffles only ``k`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, group_cols, order_by, 1).drop("place")


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add ``offset``, the running sum of ``amount`` within the group, excluding the current row.

    The input is range-partitioned evenly, regardless of group sizes. Each partition is summed
    independently, starting from a carry row that holds the total of the preceding partitions. The
    partitions are materialized first because their boundaries are determined by sampling.
    """
    partitioned = materialize(
        df.withColumn("_amount", amount)
        .repartitionByRange(*group_cols, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    carry_rows = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(F.sum("_amount").alias("_amount"))
        .withColumn("_amount", _exclusive_running_sum(group_cols, ["_slice"]))
        .withColumn("_is_row", F.lit(False))
    )
    return (
        union_all([partitioned.withColumn("_is_row", F.lit(True)), carry_rows])
        .withColumn(
            "offset",
            _exclusive_running_sum([*group_cols, "_slice"], ["_is_row", *order_by]),
        )
        .filter("_is_row")
        .drop("_amount", "_slice", "_is_row")
    )


def _exclusive_running_sum(
    group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("_amount").over(window), F.lit(0))


def find_gaps_and_islands(
    df: DataFrame, group_cols: Sequence[str], position: Column
) -> DataFrame:
    """Split the integer positions of each group into contiguous ranges.

    A range runs from ``start`` (inclusive) to ``stop`` (exclusive). ``held`` is true for an island,
    where the group has rows, and false for a gap between two islands. Duplicate rows have no effect.

    An aggregate finds the range boundaries, so only those need to be sorted.
    """
    markers = F.array(
        F.struct(position.alias("start"), F.lit(_HELD).alias("mark")),
        F.struct((position + 1).alias("start"), F.lit(_FOLLOWS).alias("mark")),
    )
    boundaries = (
        df.filter(position.isNotNull())
        .select(*group_cols, F.inline(markers))
        .groupBy(*group_cols, "start")
        .agg(F.bit_or("mark").alias("mark"))
        .filter(F.col("mark") != (_HELD | _FOLLOWS))
    )
    stop = F.lead("start").over(Window.partitionBy(*group_cols).orderBy("start"))
    return boundaries.select(
        *group_cols, "start", stop.alias("stop"), (F.col("mark") == _HELD).alias("held")
    ).filter(F.col("stop").isNotNull())
