"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Sketch every text and collapse exact duplicates into a single node.
2. Bucket nodes by band. Buckets with the same minimum node (the hub) are merged into one
   neighbourhood, so a text is shuffled once per hub rather than once per band or candidate pair.
3. Split each neighbourhood into overlapping tiles of bounded size. A task compares the full
   shingle sets in a tile and emits at most one edge per member instead of all similar pairs.
4. This usually connects even a very large neighbourhood in linear time. Members outside its
   largest component are then compared against all its tiles, unless they have too many shingles
   that occur in no other member.

Every candidate pair is therefore verified or already connected, without capping bucket sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loadline.llm import shingle_sets
from loadline.llm.arrays import ship_package_to_workers, iter_text_slices
from loadline.llm.documents import (
    join_results,
    document_key,
    select_key_and_text,
    disable_broadcast,
    temp_column_name,
    with_struct_fields,
    join_texts,
    materialize_and_clean_shuffles,
)
from loadline.llm.words import fold_case, gram_hashes, extract_words
from loadline.operators.graphs import with_connected_components
from loadline.operators.joins import lookup
from loadline.operators.ordering import first_per_group
from loadline.session import get_parallelism

_SKETCH_TYPE = pa.struct({"n_shingles": pa.int64(), "buckets": pa.list_(pa.int64())})


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if the Jaccard similarity of their ``width``-word shingles is at least
    ``percent``. Each band has as many rows as possible while keeping the false negative rate at the
    threshold within ``max_miss``. A tile holds about ``tile_bytes`` bytes or ``tile_texts`` texts,
    whichever limit is reached first.
    """

    percent: int = 80
    width: int = 5
    bins: int = 256
    max_miss: float = 1e-5
    tile_bytes: int = 1 << 20
    tile_texts: int = 256

    def band_rows(self) -> int:
        for rows in range(self.bins, 0, -1):
            if (1 - (self.percent / 100) ** rows) ** (
                self.bins // rows
            ) <= self.max_miss:
                return rows
        raise ValueError(
            f"{self.bins} bins are too few for a similarity of {self.percent}%"
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, adding ``n_shingles``, ``component_id`` and ``kept`` columns.

    ``component_id`` is the minimum id in the document's connected component, and ``kept`` is true
    if the document has that id. A null id is chosen only if the component has no other id.

    Text is split on whitespace and ASCII letters are lowercased. A text with fewer words than the
    shingle width forms a single shingle. Null texts and texts without words have no shingles and
    match nothing. Matching is by text, so sharing an id does not connect documents, and duplicate
    rows each get the result. Result columns overwrite input columns of the same name.
    """
    component_id = F.col("leader.doc_id").alias("component_id")
    groups = _find_duplicate_groups(docs, similarity).select(
        "key", "n_shingles", component_id
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return join_results(docs, groups).withColumn("kept", is_canonical)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each group's minimum-id row unchanged and exactly once, even if it is repeated."""
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    leaders = _find_duplicate_groups(docs, similarity).where(
        F.col("key") == F.col("leader")
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(
            disable_broadcast(leaders.select(F.col("key").alias(key_col))),
            key_col,
            "left_semi",
        )
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .where(F.col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )


def _find_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``key`` with ``n_shingles`` and its group's canonical key, ``leader``."""
    ship_package_to_workers(docs.sparkSession)
    texts = select_key_and_text(docs)
    sketches = materialize_and_clean_shuffles(_sketched(texts, similarity))
    distinct_sketches = first_per_group(
        sketches.where(F.col("n_shingles") > 0), ["content"], _canonical_order()
    )
    nodes = materialize_and_clean_shuffles(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )

    members = materialize_and_clean_shuffles(_build_neighbourhoods(nodes))
    edges = materialize_and_clean_shuffles(
        _verify_tiles(_assign_tiles(members), texts, similarity)
    )
    components = materialize_and_clean_shuffles(
        with_connected_components(nodes.select("node", "content", "key"), "node", edges)
    )
    unresolved = materialize_and_clean_shuffles(
        _find_unresolved_members(members, components)
    )
    if not unresolved.isEmpty():
        tiles = _build_cross_tiles(
            materialize_and_clean_shuffles(
                _filter_linkable_members(unresolved, texts, similarity)
            )
        )
        contracted_nodes = components.withColumn("node", F.col("component"))
        edges = _verify_tiles(tiles, texts, similarity)
        components = materialize_and_clean_shuffles(
            with_connected_components(contracted_nodes, "node", edges)
        )

    leaders = first_per_group(components, ["component"], _canonical_order())
    with_leaders = lookup(
        components,
        leaders.select("component", F.col("key").alias("leader")),
        ["component"],
    )
    documents = sketches.select("key", "content", "n_shingles").distinct()
    return lookup(
        documents, with_leaders.select("content", "leader"), ["content"]
    ).select("key", "n_shingles", F.coalesce("leader", "key").alias("leader"))


def _canonical_order() -> list[Column]:
    return [F.col("key.doc_id").asc_nulls_last(), F.col("key.text_hash")]


def _sketched(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace text with ``n_shingles``, LSH ``buckets``, a ``content`` hash and tile ``load``."""
    rows_per_band = similarity.band_rows()

    def sketch_slice(text_slice: pa.Array) -> pa.Array:
        shingle_hashes, set_sizes = shingle_sets.hash_shingle_sets(
            text_slice, similarity.width
        )
        band_keys = shingle_sets.compute_band_keys(
            shingle_sets.sketch(shingle_hashes, set_sizes, similarity.bins),
            rows_per_band,
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(len(text_slice) + 1) * band_keys.shape[1], band_keys.ravel()
        )
        return pa.StructArray.from_arrays([set_sizes, buckets], type=_SKETCH_TYPE)

    @F.arrow_udf(from_arrow_type(_SKETCH_TYPE))
    def sketch(batch: pa.Array) -> pa.Array:
        chunks = [
            sketch_slice(batch[row_slice]) for row_slice in iter_text_slices(batch)
        ]
        return pa.chunked_array(chunks, _SKETCH_TYPE).combine_chunks()

    byte_fraction = F.octet_length("text") / similarity.tile_bytes
    tile_load = F.greatest(byte_fraction, F.lit(1 / similarity.tile_texts))
    with_metadata = texts.withColumns(
        {"content": F.unhex(F.sha2("text", 256)), "load": tile_load}
    )
    return with_struct_fields(with_metadata, sketch("text")).drop("text")


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return the members of each ``hub`` with the number of ``tiles`` needed to hold them."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    hubs = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("hub"), F.count("*").alias("count"))
        .where(F.col("count") > 1)
    )
    members = materialize_and_clean_shuffles(
        lookup(node_buckets, hubs, ["bucket"], "inner")
        .select("hub", "node")
        .distinct()
        .join(nodes.select("node", "key", "n_shingles", "load"), "node")
    )
    return lookup(
        members, members.groupBy("hub").agg(_tile_count().alias("tiles")), ["hub"]
    )


def _tile_count(condition: Column | None = None) -> Column:
    return F.ceil(
        F.sum("load" if condition is None else F.when(condition, F.col("load")))
    )


def _hashed_tile_ids(count: str, salt: int = 0) -> Column:
    return F.array(F.pmod(F.xxhash64(F.lit(salt), "hub", "node"), count))


def _all_tile_ids(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition members into tiles, salting multi-tile hubs twice so their tiles overlap."""

    def assign_with_salt(df: DataFrame, salt: int) -> DataFrame:
        tile_id = F.xxhash64(F.lit(salt), "hub", _hashed_tile_ids("tiles", salt))
        return df.select(tile_id.alias("tile"), "node", "key")

    return assign_with_salt(members, 0).union(
        assign_with_salt(members.where(F.col("tiles") > 1), 1)
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of hubs that span multiple tiles and multiple components.

    ``is_loose`` flags members outside the hub's largest component.
    """
    multi_tile_members = members.where(F.col("tiles") > 1).join(
        components.select("node", "component"), "node"
    )
    largest_components = (
        multi_tile_members.groupBy("hub", "component")
        .count()
        .groupBy("hub")
        .agg(
            F.max(F.struct("count", "component")).alias("main"),
            F.count("*").alias("components"),
        )
        .where(F.col("components") > 1)
    )
    is_outside_largest = F.col("component") != F.col("main.component")
    return lookup(multi_tile_members, largest_components, ["hub"], "inner").select(
        "hub",
        "node",
        "component",
        "key",
        "n_shingles",
        "load",
        is_outside_largest.alias("is_loose"),
    )


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with other members to reach the threshold.

    This prunes neighbourhoods of unrelated texts that only share boilerplate.
    """
    shingles = gram_hashes(extract_words(fold_case(F.col("text"))), similarity.width)
    unshared_counts = (
        join_texts(members.select("key", "node").distinct(), texts)
        .select("node", F.explode(shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .where(F.col("node") == F.col("last"))
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    n_shared = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    can_reach_threshold = 100 * n_shared >= similarity.percent * F.col("n_shingles")
    return (
        members.join(unshared_counts, "node", "left")
        .where(can_reach_threshold)
        .drop("private")
    )


def _build_cross_tiles(members: DataFrame) -> DataFrame:
    """Build tiles for a blocked cross join of each hub's ``is_loose`` members with all its members."""
    tile_counts = _tile_count().alias("across"), _tile_count(F.col("is_loose")).alias(
        "down"
    )
    grid_sizes = members.groupBy("hub").agg(*tile_counts).where(F.col("down") > 0)
    grid_members = lookup(members, grid_sizes, ["hub"], "inner")

    def assign_to_cells(df: DataFrame, x_ids: Column, y_ids: Column) -> DataFrame:
        cells = df.withColumn("x", F.explode(x_ids)).withColumn("y", F.explode(y_ids))
        tile_id = F.xxhash64("hub", "x", "y").alias("tile")
        return cells.select(tile_id, F.col("component").alias("node"), "key")

    loose_tiles = assign_to_cells(
        grid_members.where("is_loose"),
        _all_tile_ids("across"),
        _hashed_tile_ids("down"),
    )
    return loose_tiles.union(
        assign_to_cells(grid_members, _hashed_tile_ids("across"), _all_tile_ids("down"))
    )


def _verify_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all similar pairs within the tiles."""
    tiles_by_key = tiles.groupBy("key", "node").agg(
        F.collect_set("tile").alias("tiles")
    )
    return (
        first_per_group(join_texts(tiles_by_key, texts), ["key"], ["node"])
        .select(F.explode("tiles").alias("tile"), "node", "text")
        .repartition(get_parallelism(tiles.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(lambda tile: _find_tile_edges(similarity, tile), "a long, b long")
    )


def _find_tile_edges(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("node")
    shared_counts = shingle_sets.count_shared_shingles(tile["text"], similarity.width)
    set_sizes = shared_counts.diagonal()
    is_similar = 100 * shared_counts >= similarity.percent * (
        set_sizes[:, None] + set_sizes - shared_counts
    )
    roots = np.arange(len(tile))
    while ((min_roots := np.where(is_similar, roots, len(tile)).min(1)) < roots).any():
        roots = min_roots[min_roots]
    nodes = tile["node"].to_numpy()
    return pa.table({"a": nodes, "b": nodes[roots]}).filter(nodes != nodes[roots])
