"""FIFO allocation of supply to demand, computed for all pools at once without iteration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize
from loadline.operators.joins import lookup, union_all
from loadline.operators.ordering import with_offsets


def allocate(
    demand: DataFrame, supply: DataFrame, pool_keys: Sequence[str], largest_supply: int
) -> DataFrame:
    """Allocate supply to demand within each pool in FIFO order.

    Both inputs need positive integer ``units`` and a struct sort key that is unique within the
    pool, named ``demand`` and ``supply`` respectively. The result contains the pool keys, both
    structs and the allocated ``units``. ``supply`` is null for unmet demand. No supply row may
    exceed ``largest_supply`` units.

    Cumulative sums map each row to an interval, and each demand is matched to the supplies it
    overlaps. This range join runs as an equi-join on fixed-size blocks, so even a very large pool
    is distributed across the cluster.
    """
    combined = union_all([demand, supply]).withColumn(
        "_is_supply", F.col("supply").isNotNull()
    )
    ranges = with_offsets(
        combined, [*pool_keys, "_is_supply"], ["demand", "supply"], F.col("units")
    )
    ranges = materialize(ranges.withColumn("end", F.col("offset") + F.col("units")))
    demand_ranges = ranges.filter(~F.col("_is_supply")).select(
        *pool_keys, "demand", "offset", "end"
    )
    supply_ranges = ranges.filter("_is_supply").select(
        *pool_keys,
        "supply",
        F.col("offset").alias("supply_offset"),
        F.col("end").alias("supply_end"),
    )

    def block_index(position: Column) -> Column:
        return F.floor(position / largest_supply)

    def explode_blocks(df: DataFrame, offset_col: str, end_col: str) -> DataFrame:
        blocks = F.sequence(
            block_index(F.col(offset_col)), block_index(F.col(end_col) - 1)
        )
        return df.withColumn("block", F.explode(blocks))

    overlap_start = F.greatest("offset", "supply_offset")
    allocations = (
        lookup(
            explode_blocks(demand_ranges, "offset", "end"),
            explode_blocks(supply_ranges, "supply_offset", "supply_end"),
            [*pool_keys, "block"],
            "inner",
        )
        .filter(block_index(overlap_start) == F.col("block"))
        .select(
            *pool_keys,
            "demand",
            "supply",
            (F.least("end", "supply_end") - overlap_start).alias("units"),
        )
    )
    supply_totals = supply_ranges.groupBy(*pool_keys).agg(
        F.max("supply_end").alias("supply_end")
    )
    unmet_demand = lookup(demand_ranges, supply_totals, pool_keys).select(
        *pool_keys,
        "demand",
        (F.col("end") - F.greatest("offset", "supply_end")).alias("units"),
    )
    return union_all([allocations, unmet_demand]).filter(F.col("units") > 0)
