"""Approximate nearest neighbour search for sparse, positive vectors, with exact cosine similarity.

Vectors are DataFrames of ``id``, ``feature`` and ``weight``. Frequent features occur in nearly all
vectors, so a self-join on feature would compare all pairs. Candidates come from two cheaper sources:

* Vectors are sorted by their highest-weighted features, several times with different random
  feature scaling. Similar vectors sort close together, and each block of a sort order is searched
  with one small matrix multiplication. Block size is fixed, so similar vectors cannot cause skew.
* Sorting misses weak overlaps, so each vector is also compared with the vectors that have the
  highest weights for its top features.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize, materialize_with_metrics
from loadline.operators.joins import lookup
from loadline.operators.ordering import top_k, with_offsets
from loadline.session import get_parallelism

# The block search hashes features into this many slots, which bounds the size of any vector.
SKETCH_DIMENSIONS = 16_384
NUM_TOP_FEATURES = 6
BLOCK_ROWS = 1_024


def find_nearest_neighbours(
    vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` rows per string ``id``, with a ``neighbour`` and positive ``similarity``.

    Increasing ``block_rows`` improves recall at a proportional increase in cost.
    """
    norms = vectors.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    scaled = lookup(vectors, norms, ["id"]).withColumn(
        "weight", F.col("weight") / F.col("norm")
    )
    unit_vectors = materialize(scaled.drop("norm"))

    # Both sources only estimate the similarity, so keep a few extra candidates for exact reranking.
    num_candidates = k + 3
    candidates = _block_candidates(
        unit_vectors, num_candidates, block_rows
    ).unionByName(_shared_feature_candidates(unit_vectors, k))
    deduplicated = candidates.groupBy("id", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    query_features = lookup(
        unit_vectors,
        _select_top_neighbours(deduplicated, num_candidates).drop("similarity"),
        ["id"],
        "inner",
    )
    shared_features = lookup(
        query_features, _as_neighbours(unit_vectors), ["neighbour", "feature"], "inner"
    )
    return _select_top_neighbours(_compute_dot_products(shared_features), k)


def _select_top_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, ["id"], [F.desc("similarity"), "neighbour"], k).drop("place")


def _as_neighbours(unit_vectors: DataFrame) -> DataFrame:
    return unit_vectors.select(
        F.col("id").alias("neighbour"), "feature", F.col("weight").alias("theirs")
    )


def _compute_dot_products(shared_features: DataFrame) -> DataFrame:
    dot_product = F.least(F.sum(F.col("weight") * F.col("theirs")), F.lit(1.0))
    return shared_features.groupBy("id", "neighbour").agg(
        dot_product.alias("similarity")
    )


def _shared_feature_candidates(unit_vectors: DataFrame, k: int) -> DataFrame:
    top_features = top_k(
        unit_vectors, ["id"], [F.desc("weight"), "feature"], NUM_TOP_FEATURES
    )
    top_vectors = top_k(unit_vectors, ["feature"], [F.desc("weight"), "id"], k + 1)
    shared_features = lookup(
        top_features, _as_neighbours(top_vectors), ["feature"], "inner"
    )
    return _compute_dot_products(
        shared_features.filter(F.col("id") != F.col("neighbour"))
    )


def _block_candidates(unit_vectors: DataFrame, k: int, block_rows: int) -> DataFrame:
    sketches, metrics = materialize_with_metrics(
        unit_vectors.groupBy(
            "id", F.pmod(F.hash("feature"), F.lit(SKETCH_DIMENSIONS)).alias("slot")
        )
        .agg(F.sum("weight").cast("float").alias("weight"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("slot", "weight")).alias("sketch")),
        vectors=F.count("*"),
    )
    # With more blocks, a sort order is more likely to separate neighbours, so use more orderings.
    num_orderings = 2 + math.ceil(math.log2(1 + metrics["vectors"] / block_rows))
    signatures = sketches.withColumn(
        "ordering", F.explode(F.lit(list(range(num_orderings))))
    ).select("id", "ordering", _signature().alias("signature"))
    block_assignments = with_offsets(
        signatures, ["ordering"], ["signature", "id"], F.lit(1)
    ).select("id", "ordering", F.floor(F.col("offset") / block_rows).alias("block"))
    return (
        lookup(block_assignments, sketches, ["id"], "inner")
        .repartition(get_parallelism(unit_vectors.sparkSession), "ordering", "block")
        .groupBy("ordering", "block")
        .applyInArrow(
            _make_block_search(k), "id string, neighbour string, similarity float"
        )
    )


def _signature() -> Column:
    """Return hashes of a sketch's top slots, after scaling each weight by 0.5 to 2 per ordering."""

    def perturb_weight(entry: Column) -> Column:
        slot_hash = F.hash("ordering", entry["slot"])
        weight = entry["weight"] * F.pow(2.0, slot_hash / 2.0**31)
        return F.struct(weight.alias("weight"), slot_hash.alias("label"))

    sorted_entries = F.sort_array(F.transform("sketch", perturb_weight), asc=False)
    return F.slice(sorted_entries["label"], 1, NUM_TOP_FEATURES)


def _make_block_search(k: int) -> Callable:
    """Build a function that finds the ``k`` most similar sketches for each sketch in a block."""

    def search(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        sketches = block["sketch"].combine_chunks()
        entries = sketches.flatten()
        parent_indices = sketches.value_parent_indices().to_numpy()
        weights = entries.field("weight").to_numpy()
        weights = (
            weights / np.sqrt(np.bincount(parent_indices, weights**2))[parent_indices]
        )
        # Omit slots used by only one sketch in the block, as they do not affect any dot product.
        slots = entries.field("slot").to_numpy()
        is_shared = np.bincount(slots)[slots] > 1
        shared_slots, columns = np.unique(slots[is_shared], return_inverse=True)
        matrix = np.zeros((len(block), len(shared_slots)), dtype=np.float32)
        matrix[parent_indices[is_shared], columns] = weights[is_shared]
        cosines = matrix @ matrix.T
        np.fill_diagonal(cosines, 0)
        num_neighbours = min(k, len(block))
        query_rows = np.repeat(np.arange(len(block)), num_neighbours)
        neighbour_rows = np.argpartition(-cosines, num_neighbours - 1, axis=1)[
            :, :num_neighbours
        ].ravel()
        pairs = {
            "id": block["id"].take(query_rows),
            "neighbour": block["id"].take(neighbour_rows),
        }
        similarity = cosines[query_rows, neighbour_rows]
        return pa.table({**pairs, "similarity": similarity}).filter(similarity > 0)

    return search
