"""Compute and merge Burrows-Wheeler transforms (BWTs) of small shards (Holt and McMillan, 2014).

Each shard is treated as a cyclic string, with rotations sorted by their first ``depth`` bytes only.
This is enough to find repeats of ``depth`` bytes, and it bounds the number of merge passes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from loadline.llm.arrays import lengths_to_offsets, mark_run_starts

# Up to this size, three ranks and a position fit into one 64-bit sort key.
MAX_SHARD_BYTES = 1 << 16


def transform(shard: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT (the byte preceding each sorted rotation) and each rotation's start offset."""
    ranks = shard.astype(np.uint64)
    bits = 8
    prefix_len = 1
    while True:
        keys = np.arange(len(shard), dtype=np.uint64)
        for field in range(48 // bits):
            keys |= np.roll(ranks, -field * prefix_len) << 64 - (field + 1) * bits
        keys.sort()
        starts = (keys & 0xFFFF).view(np.int64)
        prefix_len = prefix_len * (48 // bits)
        if prefix_len >= depth:
            return shard[starts - 1], starts
        ranks[starts], bits = np.cumsum(mark_run_starts(keys >> 16)) - 1, 16


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of the BWTs into one sorted order, using only the BWT bytes.

    Return the global row indices across all shards, and the length of each row's longest common
    prefix (LCP) with the previous row, capped at ``depth``.

    Given an interleave sorted by ``h`` bytes, applying the LF mapping and stably sorting by the
    preceding byte sorts it by ``h + 1``. Adjacent rows that first fall into different blocks in
    pass ``h + 1`` have an LCP of ``h`` (Egidi and Manzini, 2017).
    """
    bwt_bytes = np.concatenate(bwts)
    lf_mapping = np.empty(len(bwt_bytes), np.intp)
    for offset, bwt in zip(lengths_to_offsets([len(bwt) for bwt in bwts]), bwts):
        lf_mapping[offset + np.argsort(bwt, kind="stable")] = offset + np.arange(
            len(bwt)
        )
    is_bucket_start = mark_run_starts(np.sort(bwt_bytes, kind="stable"))

    interleave = np.arange(len(bwt_bytes))
    block_ids = np.zeros(len(bwt_bytes), np.int32)
    lcp = np.full(len(bwt_bytes), depth, np.int16)
    for _ in range(depth):
        # For single bytes, a stable argsort is one counting sort pass.
        sort_order = np.argsort(bwt_bytes.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave).take(sort_order)
        is_block_start = mark_run_starts(block_ids.take(sort_order)) | is_bucket_start
        lcp -= is_block_start
        block_ids = np.cumsum(is_block_start, dtype=np.int32)
    return interleave, lcp
