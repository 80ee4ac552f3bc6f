"""Iterative graph operators. Each iteration runs a few aggregates and joins and is materialized."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize, materialize_with_metrics
from loadline.operators.joins import lookup, union_all
from loadline.operators.ordering import first_per_group


def build_star_edges(
    members: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Return one edge ``(a, b)`` per member, connecting it to the smallest node in its group."""
    hubs = members.groupBy(*group_cols).agg(F.min(node_col).alias("b"))
    return lookup(members, hubs, group_cols, "inner").select(
        F.col(node_col).alias("a"), "b"
    )


def with_connected_components(
    nodes: DataFrame, node_col: str, links: DataFrame
) -> DataFrame:
    """Add ``component``, the ID of each node's connected component under the edges ``(a, b)``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash until no edges remain. The hash is reseeded on each iteration, so
    the graph shrinks by a constant factor regardless of its shape, and the number of iterations is
    logarithmic even for a single long path.
    """
    mappings: list[DataFrame] = []
    while True:
        links, metrics = materialize_with_metrics(
            _normalize_edges(links), links=F.count("*")
        )
        if not metrics["links"]:
            break
        mappings.append(_find_min_neighbours(links, seed=len(mappings)))
        links = _relabel(_relabel(links, "a", mappings[-1]), "b", mappings[-1])

    labelled = nodes.withColumn("component", F.col(node_col))
    if not mappings:
        return labelled
    # Later mappings are smaller, so compose them in reverse order.
    composed = mappings.pop()
    while mappings:
        composed = _relabel(mappings.pop(), "into", composed)
    return _relabel(labelled, "component", composed)


def _normalize_edges(links: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return links.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_min_neighbours(links: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("into"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        links.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["into"].alias("into"))
    )


def _relabel(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(F.col("node").alias(column), F.col("into").alias("_label"))
    relabelled = lookup(rows, labels, [column]).withColumn(
        column, F.coalesce("_label", column)
    )
    return relabelled.drop("_label")


def greedy_matching(
    edges: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_rows: int = 100_000,
) -> DataFrame:
    """Scan edges in ``order_by`` order and accept each one whose endpoints are both unmatched.

    Requires at most one edge per pair of endpoints and no ties in ``order_by``. Locally dominant
    edges (ranked first at both endpoints) are accepted using joins, which also discard conflicting
    edges. The rest are range-partitioned into slices of about ``slice_rows`` rows and scanned in
    parallel. An edge is deferred to the next iteration if an earlier edge at either endpoint is
    undecided or belongs to an earlier slice.

    The result matches the sequential algorithm. Each iteration resolves all locally dominant edges
    (Preis, 1999) and the entire first slice, so there are never more iterations than slices.
    """
    edges = materialize(edges)
    best_left, best_right = (
        first_per_group(edges, keys, order_by) for keys in (left_keys, right_keys)
    )
    edge_keys = [*left_keys, *right_keys]
    dominant = materialize(
        lookup(best_left, best_right.select(*edge_keys), edge_keys, "left_semi")
    )
    for keys in (left_keys, right_keys):
        edges = lookup(edges, dominant.select(*keys), keys, "left_anti")
    edges, metrics = materialize_with_metrics(edges, open=F.count("*"))
    partitioned = edges.repartitionByRange(metrics["open"] // slice_rows + 1, *order_by)
    pending = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    schema = pending.withColumn("_accepted", F.lit(True)).schema
    accepted = [dominant]
    while metrics["open"]:
        annotated = pending
        for name, keys in (("_left_from", left_keys), ("_right_from", right_keys)):
            annotated = lookup(
                annotated, pending.groupBy(*keys).agg(F.min("_slice").alias(name)), keys
            )
        sorted_edges = annotated.repartition("_slice").sortWithinPartitions(
            "_slice", *order_by
        )
        result = materialize(
            sorted_edges.mapInArrow(_through_slices(left_keys, right_keys), schema)
        )
        matched = result.filter("_accepted")
        deferred = result.filter(~F.col("_accepted"))
        accepted.append(matched.drop("_slice", "_accepted"))
        for keys in (left_keys, right_keys):
            deferred = lookup(deferred, matched.select(*keys), keys, "left_anti")
        pending, metrics = materialize_with_metrics(
            deferred.drop("_accepted"), open=F.count("*")
        )
    return union_all(accepted)


def _through_slices(left_keys: Sequence[str], right_keys: Sequence[str]) -> Callable:
    """Build a ``mapInArrow`` function that greedily matches the edges within each slice.

    ``_accepted`` is true for accepted edges and false for deferred ones. Rejected edges are dropped.
    """

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_slice = None
        matched = set()
        undecided = set()
        for batch in batches:
            slice_ids = batch["_slice"].to_numpy()
            seen_earlier = [
                batch[name].to_numpy() < slice_ids
                for name in ("_left_from", "_right_from")
            ]
            endpoints = [
                zip(repeat(side), *(batch[name].to_pylist() for name in keys))
                for side, keys in enumerate((left_keys, right_keys))
            ]
            decisions = []
            for slice_id, has_earlier, *edge in zip(
                slice_ids, seen_earlier[0] | seen_earlier[1], *endpoints
            ):
                if slice_id != current_slice:
                    current_slice = slice_id
                    matched = set()
                    undecided = set()
                if matched.isdisjoint(edge):
                    decisions.append(not has_earlier and undecided.isdisjoint(edge))
                    (matched if decisions[-1] else undecided).update(edge)
                else:
                    decisions.append(None)
            is_accepted = pa.array(decisions, pa.bool_())
            edges = batch.drop_columns(["_left_from", "_right_from"])
            yield edges.append_column("_accepted", is_accepted).filter(
                is_accepted.is_valid()
            )

    return match_batches
