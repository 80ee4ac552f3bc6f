"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and
split into fixed-size token blocks. The mix has one slot per block. Slot ``i`` of ``n`` maps to the
point ``i * g mod n``, where ``g / n`` approximates the fractional part of the golden ratio, and is
assigned to the source whose cumulative weight interval contains that point. The points are evenly
distributed, so any range of slots approximates the target proportions. They also form a
permutation, so the full mix matches them exactly. Each source's slots are ranked and joined to its
blocks in shuffled order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import gcd, isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.llm.constants import search_sorted
from loadline.llm.documents import (
    disable_broadcast,
    temp_column_name,
    materialize_and_clean_shuffles,
)
from loadline.operators.ordering import with_offsets

SourceWeightFn = Callable[[Sequence[str | None]], Sequence[float]]

_PLAN_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "target": pa.float64(),
        **dict.fromkeys(
            ["number", "source_size", "quota", "blocks", "stride"], pa.int64()
        ),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    The mix contains the fraction ``share`` of all tokens and uses each document at most
    ``max_repeats`` times. One row per source is collected and broadcast; exceeding ``max_sources``
    raises an error.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_tokens: int = 1024
    seed: int = 0
    max_sources: int = 100_000


@dataclass(frozen=True)
class MixResult:
    """Per-document and per-slot views of a mix.

    ``documents``: the input rows with their source's ``source_size`` and ``target``, and the number
    of tokens sampled from each row (``taken``).

    ``schedule``: the token ranges to read, in ``slot`` and ``place`` order. Each row is the range
    ``[start, stop)`` of ``doc_id`` from ``source``. Slots have no gaps, and each source has at most
    one partially filled slot.
    """

    documents: DataFrame
    schedule: DataFrame

    def whole_documents(self) -> DataFrame:
        """Repeat each row as many times as it was sampled.

        Each source's one partially sampled document is rounded to a whole number of copies.
        """
        copy_col = temp_column_name()
        n_copies = F.round(F.try_divide("taken", "size")).cast("int")
        exploded_copies = F.explode(F.array_repeat(F.lit(0), n_copies))
        return self.documents.withColumn(copy_col, exploded_copies).drop(copy_col)


def mix_sources(
    docs: DataFrame, weight_fn: SourceWeightFn, config: MixConfig = MixConfig()
) -> MixResult:
    """Build a weighted mix from rows with ``doc_id``, ``source`` and ``size`` (in tokens).

    ``weight_fn`` takes the source names in code point order and returns their weights. Each
    source's target is met to the nearest token, and results are deterministic. Null is treated as
    a separate source and sorts last. A null or negative size counts as 0, and such rows are never
    sampled. Duplicate rows and IDs are treated as separate documents. Empty input produces an empty
    mix. Output columns overwrite input columns of the same name.
    """
    spark = docs.sparkSession
    row_id_col = temp_column_name()
    indexed_docs = materialize_and_clean_shuffles(
        docs.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    size = F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size")
    doc_sizes = indexed_docs.select(
        F.col(row_id_col).alias("row"), "doc_id", F.col("source").cast("string"), size
    )

    plan = _build_mix_plan(doc_sizes, weight_fn, config)
    sources = F.broadcast(
        spark.createDataFrame(plan).withColumnRenamed("source", "planned")
    )
    docs_with_plan = doc_sizes.join(
        sources, F.col("source").eqNullSafe(F.col("planned"))
    )
    slots = _assign_slots(spark, plan, sources)
    schedule = materialize_and_clean_shuffles(
        _split_into_blocks(docs_with_plan, config).join(slots, ["number", "block"])
    )

    sampled_tokens = schedule.groupBy("row").agg(
        F.sum(F.col("stop") - F.col("start")).alias("taken")
    )
    results = (
        docs_with_plan.join(sampled_tokens, "row", "left")
        .fillna({"taken": 0})
        .select(F.col("row").alias(row_id_col), "source_size", "target", "taken")
    )
    base_docs = indexed_docs.drop("source_size", "target", "taken")
    return MixResult(
        base_docs.join(disable_broadcast(results), row_id_col).drop(row_id_col),
        schedule.select("slot", "place", "source", "doc_id", "start", "stop"),
    )


def compute_capped_targets(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap proportionally."""
    exact_weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(exact_weights)
    nonzero_indices = [i for i, weight in enumerate(exact_weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / exact_weights[i]):
        targets[i] = min(Fraction(caps[i]), total * exact_weights[i] / remaining_weight)
        total = total - targets[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return targets


def golden_stride(count: int) -> int:
    """Return a stride coprime to ``count`` and close to ``count`` divided by the golden ratio.

    The discrepancy of its multiples is bounded by the sum of the continued fraction terms of
    ``stride / count``, so the nearby candidate with the smallest sum is chosen.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, count
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = (isqrt(5 * count * count) - count) // 2
    candidates = [
        stride
        for stride in range(max(1, ideal - 16), ideal + 17)
        if gcd(stride, count) == 1
    ]
    return min(
        candidates or [1],
        key=lambda stride: (sum_continued_fraction_terms(stride), abs(stride - ideal)),
    )


def _build_mix_plan(
    doc_sizes: DataFrame, weight_fn: SourceWeightFn, config: MixConfig
) -> pa.Table:
    totals = doc_sizes.groupBy("source").agg(F.sum("size"))
    source_rows = (
        totals.orderBy(F.asc_nulls_last("source"))
        .limit(config.max_sources + 1)
        .collect()
    )
    if len(source_rows) > config.max_sources:
        raise ValueError(
            f"more than {config.max_sources} sources; group them or raise max_sources"
        )
    names = [name for name, _ in source_rows]
    sizes = [size for _, size in source_rows]
    weights = list(weight_fn(names))
    if len(weights) != len(names) or min(weights, default=0) < 0:
        raise ValueError("each source needs one weight, of 0 or more")

    caps = [config.max_repeats * size for size in sizes]
    targets = compute_capped_targets(Fraction(config.share) * sum(sizes), weights, caps)
    quotas = [round(target) for target in targets]
    block_counts = [-(-quota // config.block_tokens) for quota in quotas]
    columns = names, map(float, targets), range(len(names)), sizes, quotas, block_counts
    return pa.table(
        [*map(list, columns), [golden_stride(n) for n in block_counts]],
        schema=_PLAN_SCHEMA,
    )


def _multiply_mod(factor_col: str, stride: Column, modulus: Column) -> Column:
    return (F.col(factor_col).cast("decimal(19, 0)") * stride % modulus).cast("long")


def _assign_slots(spark: SparkSession, plan: pa.Table, sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a source index (``number``) and a ``block`` from that source."""
    cumulative_blocks = list(accumulate(plan["blocks"].to_pylist()))
    n_slots = max(cumulative_blocks, default=0)
    point = _multiply_mod("slot", F.lit(golden_stride(n_slots)), F.lit(n_slots))
    source_index = search_sorted(point, cumulative_blocks).cast("long")
    slots = spark.range(n_slots).toDF("slot").withColumn("number", source_index)
    ranked_slots = with_offsets(slots, ["number"], ["slot"], F.lit(1)).join(
        sources, "number"
    )
    block = _multiply_mod("offset", F.col("stride"), F.col("blocks"))
    return ranked_slots.select("slot", "number", block.alias("block"))


def _split_into_blocks(docs_with_plan: DataFrame, config: MixConfig) -> DataFrame:
    """Split each source's documents at ``block`` boundaries; ``place`` is the in-block offset."""
    shuffle_order = [F.xxhash64(F.lit(config.seed), "doc_id"), "size", "row"]
    docs_with_offsets = with_offsets(
        docs_with_plan.filter(F.col("size") > 0),
        ["number"],
        shuffle_order,
        F.col("size"),
    )
    begin = F.col("begin")
    end = F.col("end")
    block_size = config.block_tokens
    block_start = F.col("block") * block_size
    start = F.greatest(begin, block_start)
    stop = F.least(end, block_start + block_size)
    overlapping_blocks = F.sequence(
        F.expr(f"begin div {block_size}"), F.expr(f"(`end` - 1) div {block_size}")
    )
    return (
        docs_with_offsets.withColumn(
            "repeat", F.explode(F.lit(list(range(config.max_repeats))))
        )
        .withColumn("begin", F.col("repeat") * F.col("source_size") + F.col("offset"))
        .withColumn("end", F.least(begin + F.col("size"), F.col("quota")))
        .filter(begin < end)
        .withColumn("block", F.explode(overlapping_blocks))
        .withColumns(
            {"place": start - block_start, "start": start - begin, "stop": stop - begin}
        )
        .select("number", "block", "place", "row", "source", "doc_id", "start", "stop")
    )
