"""Group candidate duplicate substrings of a corpus by partition key and filter out the rest.

Every byte window has an anchor (minimizer): the minimum hash of the shorter substrings inside it.
Equal windows have equal anchors, so if an anchor is unique to a document, so are its windows. Each
shared anchor gets a partition key, ``home``, from the corpus page where it first occurs. Adjacent
windows with the same key are merged into one piece, so a duplicated page is shuffled once rather
than once per anchor.

Common phrases all first occur on the same few pages, whose partitions would grow with the corpus.
To avoid this skew, a common anchor is keyed by both its first and its last page, which co-locates
the anchors of one phrase and separates unrelated phrases.

Equal windows always get the same partition key. Hash collisions only add candidate pieces.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    mark_run_starts,
    flatten_to_bytes,
    concat_ranges,
    splitmix64_finalize,
    ship_package_to_workers,
)
from loadline.llm.documents import KEY_TYPE
from loadline.session import get_parallelism

PAGE_BYTES = 8192
BLOCKS_PER_BUCKET = 8
# An anchor is common if it occurs in more than this many blocks.
FEW_BLOCKS = 3
_CHUNK_WINDOWS = 1 << 15

# Anchors are shuffled as packed arrays, since one Spark row each would be several times larger.
# An anchor is identified by its bucket and a 32-bit tag.
_OCCURRENCE_DTYPE = np.dtype([("tag", "<u4"), ("page", "<u2"), ("is_shared", "?")])
# Home keys are matched to occurrences by position, so anchors need not be shuffled back.
_HOME_DTYPE = np.dtype("<u4")
_NOT_SHARED = 0


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def find_shared_pieces(
    texts: DataFrame, length: int, block_bytes: int, total_bytes: int | None = None
) -> DataFrame:
    """Return pieces that cover each potentially shared ``length``-byte window exactly once.

    Expects ``key`` and ``text``; returns ``home``, ``key``, the byte offset ``start`` and
    ``piece``. Texts are hash-partitioned into blocks of about ``block_bytes``, and each block emits
    its distinct anchors. ``total_bytes`` is their :func:`count_text_bytes`, if already computed.
    """
    spark = texts.sparkSession
    ship_package_to_workers(spark)
    total_bytes = count_text_bytes(texts) if total_bytes is None else total_bytes
    n_blocks = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // block_bytes)
    )
    n_buckets = max(
        spark.sparkContext.defaultParallelism, n_blocks // BLOCKS_PER_BUCKET
    )

    blocks = (
        texts.withColumn("block", F.pmod(F.xxhash64("key"), n_blocks))
        .repartition(get_parallelism(spark), "block")
        .groupBy("block")
    )
    homes = (
        blocks.applyInArrow(
            lambda block: _emit_anchor_occurrences(length, n_buckets, block),
            "bucket long, block long, sightings binary",
        )
        .groupBy("bucket")
        .applyInArrow(_assign_anchor_homes, "bucket long, block long, homes binary")
    )
    return blocks.cogroup(homes.groupBy("block")).applyInArrow(
        lambda block, assignments: _extract_pieces(
            length, n_buckets, block, assignments
        ),
        f"home long, key {KEY_TYPE}, start long, piece binary",
    )


class _AnchorRuns(NamedTuple):
    """Runs of windows. All windows in ``[start, stop)`` have the same row and anchor."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def _window_minima(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window length."""
    n_words = max(1, length // 16)
    word_hashes = splitmix64_finalize(
        np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    )
    n_substrings = len(data) - 8 * n_words + 1
    minima = sum(
        word_hashes[8 * i :][:n_substrings] * (2 * i + 1) for i in range(n_words)
    )
    current_width, width = 1, length - 8 * n_words + 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, n_buckets: int
) -> _AnchorRuns:
    """Find anchor runs, split at each text's page boundaries. Texts need ``length``+ bytes."""
    n_windows = len(data) - length + 1
    text_stops = offsets[1:] - length + 1
    is_boundary = np.zeros(len(data), bool)
    for start, stop in zip(offsets, text_stops):
        is_boundary[start:stop:PAGE_BYTES] = is_boundary[stop] = True
    starts, hashes = [], []
    for chunk_start in range(0, n_windows, _CHUNK_WINDOWS):
        minima = _window_minima(
            data[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1], length
        )
        run_starts = np.flatnonzero(
            mark_run_starts(minima)
            | is_boundary[chunk_start : chunk_start + len(minima)]
        )
        starts.append(chunk_start + run_starts)
        hashes.append(splitmix64_finalize(minima[run_starts]))

    starts, hashes = np.concatenate(starts), np.concatenate(hashes)
    anchors = ((hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)
    rows = np.searchsorted(offsets, starts, "right") - 1
    within_text = starts < text_stops[rows]
    stops = np.append(starts[1:], n_windows)
    return _AnchorRuns(
        *(column[within_text] for column in (anchors, rows, starts, stops))
    )


def _emit_anchor_occurrences(length: int, n_buckets: int, block: pa.Table) -> pa.Table:
    runs = _find_anchor_runs(
        *flatten_to_bytes(_sort_by_key(block)["text"]), length, n_buckets
    )
    order = np.argsort(runs.anchors)
    group_starts = np.flatnonzero(mark_run_starts(runs.anchors[order]))
    first_run = np.minimum.reduceat(order, group_starts)
    last_run = np.maximum.reduceat(order, group_starts)

    occurrences = np.empty(len(group_starts), _OCCURRENCE_DTYPE)
    occurrences["tag"], occurrences["page"] = (
        runs.anchors[first_run],
        runs.starts[first_run] // PAGE_BYTES,
    )
    occurrences["is_shared"] = runs.rows[first_run] != runs.rows[last_run]
    buckets, packed = _pack_by_group(runs.anchors[first_run] >> 32, occurrences)
    blocks = pa.repeat(block["block"][0], len(buckets))
    return pa.table({"bucket": buckets, "block": blocks, "sightings": packed})


def _assign_anchor_homes(bucket: pa.Table) -> pa.Table:
    """Return, per block, the home keys of its anchors that occur in more than one document."""
    bucket = bucket.sort_by("block")
    data, offsets = flatten_to_bytes(bucket["sightings"])
    occurrences = data.view(_OCCURRENCE_DTYPE)
    blocks = np.repeat(
        bucket["block"].to_numpy(), np.diff(offsets) // _OCCURRENCE_DTYPE.itemsize
    )
    indexed_tags = np.sort(
        occurrences["tag"].astype(np.int64) << 32 | np.arange(len(blocks))
    )
    order = indexed_tags & 0xFFFFFFFF
    group_starts = np.flatnonzero(mark_run_starts(indexed_tags >> 32))
    counts = np.diff(group_starts, append=len(order))
    is_shared = (counts > 1) | occurrences["is_shared"][order[group_starts]]

    pages = (blocks << 16 | occurrences["page"]).view(np.uint64)
    first_page = pages[order[group_starts]]
    last_page = pages[order[group_starts + counts - 1]]
    page_keys = np.where(
        counts > FEW_BLOCKS, first_page ^ splitmix64_finalize(last_page), first_page
    )
    hashed_keys = np.maximum(
        splitmix64_finalize(page_keys).astype(_HOME_DTYPE), _NOT_SHARED + 1
    )
    homes = np.empty(len(order), _HOME_DTYPE)
    homes[order] = np.repeat(np.where(is_shared, hashed_keys, _NOT_SHARED), counts)
    packed = to_binary_array(
        homes.tobytes(), offsets // _OCCURRENCE_DTYPE.itemsize * _HOME_DTYPE.itemsize
    )
    return bucket.select(["bucket", "block"]).append_column(
        "homes", packed.cast(pa.binary())
    )


def _extract_pieces(
    length: int, n_buckets: int, block: pa.Table, assignments: pa.Table
) -> pa.Table:
    block = _sort_by_key(block)
    data, offsets = flatten_to_bytes(block["text"])
    runs = _find_anchor_runs(data, offsets, length, n_buckets)
    anchor_homes = flatten_to_bytes(assignments.sort_by("bucket")["homes"])[0].view(
        _HOME_DTYPE
    )
    homes = anchor_homes[np.unique(runs.anchors, return_inverse=True)[1]].astype(
        np.int64
    )
    is_shared = homes != _NOT_SHARED
    runs, homes = _AnchorRuns(*(column[is_shared] for column in runs)), homes[is_shared]

    is_piece_start = mark_run_starts(homes) | mark_run_starts(
        (runs.starts - offsets[runs.rows]) // PAGE_BYTES
    )
    is_piece_start[1:] |= runs.starts[1:] != runs.stops[:-1]
    starts = runs.starts[is_piece_start]
    rows = runs.rows[is_piece_start]
    sizes = runs.stops[np.roll(is_piece_start, -1)] - starts + length - 1
    pieces = to_binary_array(
        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    )
    return pa.table(
        {
            "home": homes[is_piece_start],
            "key": block["key"].take(rows),
            "start": starts - offsets[rows],
            "piece": pieces.cast(pa.binary()),
        }
    )


def _sort_by_key(block: pa.Table) -> pa.Table:
    """Sort rows by key so that a rerun task computes the same pages regardless of input order."""
    return block.take(
        np.lexsort([field.to_numpy() for field in block["key"].flatten()])
    )


def _pack_by_group(
    groups: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct values of the sorted ``groups``, with their records packed as bytes."""
    group_starts = np.flatnonzero(mark_run_starts(groups))
    packed = to_binary_array(
        records.tobytes(), np.append(group_starts, len(groups)) * records.itemsize
    )
    return groups[group_starts], packed.cast(pa.binary())
