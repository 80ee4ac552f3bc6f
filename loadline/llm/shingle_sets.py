"""Compute shingle sets, similarity sketches and exact overlaps for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from loadline.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    concat_ranges,
    splitmix64_finalize,
    split_words,
)
from loadline.llm.words import SPACED_WORD

EMPTY_BIN = np.iinfo(np.uint64).max
MATRIX_CELLS = 1 << 21


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, concatenated, and the count per text."""
    words, offsets = split_words(texts, SPACED_WORD)
    encoded = pc.dictionary_encode(words)
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    counts = _count_shingles(offsets, width)
    hashes = np.zeros(counts.sum(), np.uint64)
    for column in _iter_shingle_words(
        word_hashes[encoded.indices.to_numpy()], offsets, width
    ):
        hashes = splitmix64_finalize(hashes + column)

    for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    text_indices = np.repeat(np.arange(len(texts)), counts)
    is_first_occurrence = mark_run_starts(hashes) | mark_run_starts(text_indices)
    return hashes[is_first_occurrence], np.bincount(
        text_indices[is_first_occurrence], minlength=len(texts)
    )


def sketch(elements: np.ndarray, sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the fast similarity sketch of each set (Dahlgaard, Knudsen and Thorup, 2017).

    Each of the first ``n_bins`` passes hashes every element to a bin. Pass ``n_bins + i`` assigns
    all elements to bin ``i``, so no bin stays empty. A bin keeps the minimum value from the first
    pass that fills it, so a set is done once all its bins are filled, which takes one pass for a
    large set. Two sketches match in a bin with probability equal to the Jaccard similarity, and the
    number of matching bins is concentrated as it is for independent MinHash values.
    """
    sketches = np.full((len(sizes), n_bins), EMPTY_BIN, np.uint64)
    active_sets = np.flatnonzero(sizes)
    row_offsets = np.repeat(active_sets * n_bins, sizes[active_sets])
    for pass_index, salt in enumerate(
        splitmix64_finalize(np.arange(1, 2 * n_bins + 1, dtype=np.uint64))
    ):
        if not len(active_sets):
            break
        hashes = splitmix64_finalize(elements + salt)
        bin_indices = ((hashes & 0xFFFFFFFF) * n_bins >> 32).view(np.int64)
        flat_indices = row_offsets + (
            bin_indices if pass_index < n_bins else pass_index - n_bins
        )
        np.minimum.at(sketches.ravel(), flat_indices, hashes >> 32 | pass_index << 32)
        has_empty_bins = sketches[active_sets].max(1) == EMPTY_BIN
        if not has_empty_bins.all():
            is_active = np.repeat(has_empty_bins, sizes[active_sets])
            elements = elements[is_active]
            row_offsets = row_offsets[is_active]
            active_sets = active_sets[has_empty_bins]
    return sketches


def compute_band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """Return a 64-bit LSH key for each band of ``rows`` bins in each sketch."""
    n_bands = sketches.shape[1] // rows
    keys = splitmix64_finalize(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(rows):
        keys = splitmix64_finalize(
            keys + sketches[:, row * n_bands : (row + 1) * n_bands]
        )
    return keys.view(np.int64)


def count_shared_shingles(texts: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts, comparing words, not hashes."""
    words, offsets = split_words(texts, SPACED_WORD)
    counts = _count_shingles(offsets, width)
    n_texts = len(texts)
    shingles = np.zeros(counts.sum(), np.int64)
    for column in _iter_shingle_words(_dictionary_encode(words) + 1, offsets, width):
        shingles = _dictionary_encode(shingles << 32 | column)
    postings = np.sort(shingles << 32 | np.repeat(np.arange(n_texts), counts))
    postings = postings[mark_run_starts(postings)]
    shingles = postings >> 32
    text_indices = postings & 0xFFFFFFFF
    sizes = np.bincount(text_indices, minlength=n_texts)

    is_shared = np.bincount(shingles)[shingles] > 1
    columns = np.cumsum(mark_run_starts(shingles[is_shared])) - 1
    text_indices = text_indices[is_shared]
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(1, MATRIX_CELLS // n_texts)
    shared_counts = np.zeros((n_texts, n_texts), np.int64)
    for chunk_start in range(0, n_columns, chunk_size):
        chunk = slice(
            *np.searchsorted(columns, [chunk_start, chunk_start + chunk_size])
        )
        incidence = np.zeros(
            (n_texts, min(chunk_size, n_columns - chunk_start)), np.float32
        )
        incidence[text_indices[chunk], columns[chunk] - chunk_start] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(shared_counts, sizes)
    return shared_counts


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _count_shingles(offsets: np.ndarray, width: int) -> np.ndarray:
    n_words = np.diff(offsets)
    return np.maximum(n_words - width + 1, n_words > 0)


def _iter_shingle_words(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield every shingle's first word, then its second, and so on. Short texts are zero-padded."""
    padded = np.insert(words, np.repeat(offsets[1:], width - 1), 0)
    text_starts = offsets[:-1] + (width - 1) * np.arange(len(offsets) - 1)
    starts = concat_ranges(text_starts, _count_shingles(offsets, width))
    return (padded[shift:][starts] for shift in range(width))
