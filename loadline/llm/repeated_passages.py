"""Remove passages that occur in an earlier document by merging Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need one shuffle per byte of passage length. Instead, the
corpus is partitioned into units that co-locate equal passages (:mod:`~loadline.llm.shared_pieces`).
A unit's shards are transformed independently and merged by interleave refinement. The longest
common prefix (LCP) values from the merge give the intervals of equal passages, and each interval
keeps only the occurrences in its earliest document. Matching compares bytes, never hashes.

A very frequent passage is salted across many units. The surviving passages (one copy per unit,
plus any that are merely adjacent to it) are then deduplicated across units.

The shared fraction of a corpus grows with its size, so both stages run in passes that each shuffle
at most about the size of the corpus, and every intermediate table is deleted after use.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from loadline.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flatten_to_bytes,
    concat_ranges,
    slice_by_size,
    find_true_runs,
)
from loadline.llm.burrows_wheeler import MAX_SHARD_BYTES, merge, transform
from loadline.llm.documents import (
    KEY_TYPE,
    join_results,
    broadcast_if_small,
    select_key_and_text,
    set_aside,
    text_or_empty,
    materialize_and_clean_shuffles,
)
from loadline.llm.shared_pieces import PAGE_BYTES, find_shared_pieces, count_text_bytes
from loadline.llm.words import covered, span
from loadline.operators.joins import lookup, union_all
from loadline.session import get_parallelism

_SPAN_RESULT_SCHEMA = f"key {KEY_TYPE}, start long, stop long, open binary"
# Overhead per shuffled row, excluding its text.
_ROW_BYTES = 64


@dataclass(frozen=True)
class SizeLimits:
    """Approximate limits on what a task holds in memory: a block of texts or a unit of pieces.

    A pass may shuffle up to ``turn_bytes`` even if the corpus is smaller than that.
    """

    block_bytes: int = 2 << 20
    unit_bytes: int = 192 << 10
    unit_pieces: int = 512
    turn_bytes: int = 64 << 20


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, limits: SizeLimits = SizeLimits()
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs under a smaller ``doc_id``.

    Substrings are matched against the original input and never cross document boundaries. Adds
    ``n_bytes``, ``n_removed``, ``removed`` (the maximal spans as sorted ``(start, stop)`` pairs)
    and ``kept_bytes`` (the remaining UTF-8 bytes, which may contain partial characters).

    Null text is treated as empty. Documents with a null id are excluded from matching and keep
    their text. Rows that share an id are not deduplicated against each other, and each gets its
    own result. Result columns overwrite input columns of the same name.
    """
    if not 8 <= length <= PAGE_BYTES:
        raise ValueError(f"a passage has 8 to {PAGE_BYTES} bytes")
    is_eligible = F.col("key.doc_id").isNotNull() & (F.octet_length("text") >= length)
    repeated_spans = _find_repeated_spans(
        select_key_and_text(docs).filter(is_eligible), length, limits
    )

    removed = F.coalesce("removed", F.array())
    text = text_or_empty().cast("binary")
    return join_results(docs, repeated_spans).withColumns(
        {
            "removed": removed,
            "n_bytes": F.length(text).cast("long"),
            "n_removed": covered(removed),
            "kept_bytes": F.arrow_udf(_remove_spans, BinaryType())(text, removed),
        }
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, limits: SizeLimits
) -> DataFrame:
    """Compute and materialize the ``removed`` spans for each text that has any."""
    total_bytes = count_text_bytes(texts)
    bytes_per_pass = max(total_bytes, limits.turn_bytes)
    with ExitStack() as stack:

        def materialize_passes(dfs: list[DataFrame]) -> DataFrame:
            return union_all([stack.enter_context(set_aside(df)) for df in dfs])

        with set_aside(
            find_shared_pieces(texts, length, limits.block_bytes, total_bytes)
        ) as pieces:
            passes = _assign_units(pieces, limits, bytes_per_pass)
            classified_spans = materialize_passes(
                [_find_repeats_within_units(units, length) for units in passes]
            )
        is_unresolved = F.col("open").isNotNull()
        within_unit_repeats = classified_spans.filter(~is_unresolved).drop("open")
        cross_unit_repeats = materialize_passes(
            _find_repeats_across_units(
                classified_spans.filter(is_unresolved), length, bytes_per_pass
            )
        )
        return materialize_and_clean_shuffles(
            _merge_spans(within_unit_repeats.unionByName(cross_unit_repeats))
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_list(span(F.col("start"), F.col("stop")))).alias(
                    "removed"
                )
            )
        )


def _split_into_passes(
    df: DataFrame, key: str, n_bytes: int | None, bytes_per_pass: int
) -> list[DataFrame]:
    """Hash-partition ``n_bytes`` of rows by ``key`` into passes of about ``bytes_per_pass``."""
    n_passes = -(-(n_bytes or 1) // bytes_per_pass)
    return [
        df.filter(F.pmod(F.xxhash64(key), n_passes) == pass_index)
        for pass_index in range(n_passes)
    ]


def _assign_units(
    pieces: DataFrame, limits: SizeLimits, bytes_per_pass: int
) -> list[DataFrame]:
    """Partition by ``home`` into units and passes. Skewed keys are salted and get ``is_split``."""
    size = F.length("piece")
    load = F.greatest(size / limits.unit_bytes, F.lit(1 / limits.unit_pieces))
    aggregations = F.sum(load).alias("load"), F.sum(size + _ROW_BYTES).alias("n_bytes")
    home_stats = materialize_and_clean_shuffles(
        pieces.groupBy("home").agg(*aggregations)
    )
    n_units, n_bytes = home_stats.agg(F.ceil(F.sum("load")), F.sum("n_bytes")).first()
    skewed_keys = home_stats.filter(F.col("load") > 1).select(
        "home", F.ceil("load").alias("parts")
    )
    salt = F.pmod(F.xxhash64("key", "start"), "parts")
    units = lookup(pieces, broadcast_if_small(skewed_keys), ["home"]).select(
        F.pmod(F.xxhash64("home", salt), n_units or 1).alias("unit"),
        F.col("parts").isNotNull().alias("is_split"),
        "key",
        "start",
        "piece",
    )
    return _split_into_passes(units, "unit", n_bytes, bytes_per_pass)


def _find_repeats_within_units(units: DataFrame, length: int) -> DataFrame:
    return (
        units.repartition(get_parallelism(units.sparkSession), "unit")
        .groupBy("unit")
        .applyInArrow(lambda unit: _classify_spans(length, unit), _SPAN_RESULT_SCHEMA)
    )


def _min_doc_id_per_passage(
    pieces: pa.Array, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each byte offset, return the minimum id of the pieces containing the passage there."""
    data, offsets = flatten_to_bytes(pieces)
    bwts, suffix_arrays = [], []
    for shard in slice_by_size(np.diff(offsets), MAX_SHARD_BYTES):
        bwt, starts = transform(
            data[offsets[shard.start] : offsets[shard.stop]], length
        )
        bwts.append(bwt)
        suffix_arrays.append(offsets[shard.start] + starts)
    interleave, lcp = merge(bwts, length)
    suffixes = np.concatenate(suffix_arrays)[interleave]
    interval_starts = np.flatnonzero(lcp < length)

    sentinel_id = np.iinfo(np.int64).max
    passage_doc_ids = np.where(
        _is_passage_start(offsets, length),
        np.repeat(doc_ids, np.diff(offsets)),
        sentinel_id,
    )
    min_doc_ids = np.minimum.reduceat(passage_doc_ids[suffixes], interval_starts)
    passage_doc_ids[suffixes] = np.repeat(
        min_doc_ids, np.diff(interval_starts, append=len(data))
    )
    return passage_doc_ids


def _is_passage_start(offsets: np.ndarray, length: int) -> np.ndarray:
    """Mark valid passage starts, excluding rotations that run past the end of their piece."""
    return np.arange(offsets[-1]) + length <= np.repeat(offsets[1:], np.diff(offsets))


def _classify_spans(length: int, unit: pa.Table) -> pa.Table:
    """Return a unit's confirmed repeats, plus its unresolved spans with their bytes in ``open``."""
    data, offsets = flatten_to_bytes(unit["piece"])
    sizes = np.diff(offsets)
    doc_ids = unit["key"].flatten()[0].to_numpy()
    # Deduplicate pieces before the merge, keeping the minimum document id of each.
    encoded = pc.dictionary_encode(unit["piece"].combine_chunks())
    codes = encoded.indices.to_numpy()
    piece_min_ids = np.full(len(encoded.dictionary), doc_ids.max())
    np.minimum.at(piece_min_ids, codes, doc_ids)
    passage_min_ids = _min_doc_id_per_passage(encoded.dictionary, piece_min_ids, length)
    expanded_min_ids = passage_min_ids[
        concat_ranges(flatten_to_bytes(encoded.dictionary)[1][codes], sizes)
    ]
    is_repeat = np.repeat(doc_ids, sizes) > expanded_min_ids
    is_passage = _is_passage_start(offsets, length)

    def build_spans(mask: np.ndarray, include_bytes: bool) -> pa.Table:
        starts, stops = find_true_runs(mask & is_passage)
        rows = np.searchsorted(offsets, starts, "right") - 1
        lengths = stops - starts + length - 1
        starts_in_text = unit["start"].to_numpy()[rows] + starts - offsets[rows]
        span_bytes = pa.nulls(len(rows))
        if include_bytes:
            span_bytes = to_binary_array(
                data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
        columns = [
            unit["key"].take(rows),
            starts_in_text,
            starts_in_text + lengths,
            span_bytes.cast(pa.binary()),
        ]
        return pa.table(columns, ["key", "start", "stop", "open"])

    is_split = np.repeat(unit["is_split"].to_numpy(), sizes)
    return pa.concat_tables(
        [build_spans(is_repeat, False), build_spans(is_split & ~is_repeat, True)]
    )


def _find_repeats_across_units(
    unresolved_spans: DataFrame, length: int, bytes_per_pass: int
) -> list[DataFrame]:
    """Return, per pass, the spans of passages that are earliest in their unit but not globally."""
    max_shift = F.length("open") - length
    n_bytes = unresolved_spans.agg(
        F.sum(max_shift + 1) * (length + _ROW_BYTES)
    ).first()[0]
    start = (F.col("start") + F.col("shift")).alias("start")
    passage = F.substring("open", F.col("shift") + 1, length).alias("passage")
    shifts = F.explode(F.sequence(F.lit(0), max_shift))
    passages = unresolved_spans.withColumn("shift", shifts).select(
        passage, "key", start
    )
    # Each unit leaves a passage unresolved in only one document, so even hot keys have few rows.
    doc_id = F.col("key.doc_id")
    is_repeat = doc_id > F.min(doc_id).over(Window.partitionBy("passage"))
    return [
        _merge_spans(
            pass_df.withColumn("is_later", is_repeat)
            .filter("is_later")
            .select("key", "start", (F.col("start") + length).alias("stop"))
        )
        for pass_df in _split_into_passes(passages, "passage", n_bytes, bytes_per_pass)
    ]


def _merge_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "begins", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
        )
        .withColumn("run", F.count_if("begins").over(window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    rows = np.repeat(np.arange(len(texts)), removed.value_lengths().to_numpy())
    starts, stops = (
        offsets[rows] + field.to_numpy() for field in removed.flatten().flatten()
    )
    kept_bytes = np.concatenate(
        [data[a:b] for a, b in zip([0, *stops], [*starts, len(data)])]
    )
    n_removed = np.bincount(rows, stops - starts, len(texts)).astype(np.int64)
    return to_binary_array(kept_bytes, offsets - lengths_to_offsets(n_removed)).cast(
        pa.binary()
    )
