"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000).

The most frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass
replaces a batch of pairs. Where two overlap, the more frequent one takes priority, as it would in
the sequential algorithm.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from loadline.llm.arrays import lengths_to_offsets, mark_run_starts

INITIAL_BATCH_SIZE = 512
SYMBOLS_IN_CACHE = 1 << 14
# A rule costs four symbols of storage and saves one symbol per use.
MIN_COUNT = 5


class Grammar(NamedTuple):
    """A shard of token ids encoded as a Re-Pair grammar.

    Terminal symbol ``s`` maps to token id ``alphabet[s]``. Higher symbols are nonterminals, in rule
    order. ``rules`` holds each rule's two symbols, ``lengths`` holds the number of token ids each
    rule expands to, and ``sequence`` is the compressed shard.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode token ids in ``[start, stop)``, expanding only symbols that overlap the range."""
        n_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        left_symbols, right_symbols = self.rules.reshape(-1, 2).T.astype(np.int64)
        token_ids = np.empty(stop - start, "<u4")

        def expand(symbols: np.ndarray, positions: np.ndarray) -> None:
            while len(symbols):
                is_terminal = symbols < n_terminals
                terminal_idx = np.flatnonzero(is_terminal)
                nonterminal_idx = np.flatnonzero(~is_terminal)
                token_ids[positions[terminal_idx]] = self.alphabet[
                    symbols[terminal_idx]
                ]
                rule_ids = symbols[nonterminal_idx] - n_terminals
                positions = positions[nonterminal_idx]
                left = left_symbols[rule_ids]
                right = right_symbols[rule_ids]
                right_starts = positions + lengths[left]
                needs_left = right_starts > 0
                needs_right = right_starts < len(token_ids)
                symbols = np.concatenate([left[needs_left], right[needs_right]])
                positions = np.concatenate(
                    [positions[needs_left], right_starts[needs_right]]
                )

        position = -start
        for chunk_start in range(0, len(self.sequence), SYMBOLS_IN_CACHE):
            symbols = self.sequence[
                chunk_start : chunk_start + SYMBOLS_IN_CACHE
            ].astype(np.int64)
            offsets = position + lengths_to_offsets(lengths[symbols])
            overlaps_range = np.maximum(offsets[:-1], 0) < np.minimum(
                offsets[1:], len(token_ids)
            )
            expand(symbols[overlaps_range], offsets[:-1][overlaps_range])
            position = offsets[-1]
        return token_ids


def compress(token_ids: np.ndarray) -> Grammar:
    """Build a grammar for ``token_ids``, stopping when symbols run out or a pass saves under 1%."""
    is_present = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_present)
    symbol_type = np.dtype("<u2" if len(alphabet) <= 3 << 14 else "<u4")
    sequence = (np.cumsum(is_present) - 1).astype(symbol_type)[token_ids]
    rules = np.empty((0, 2), symbol_type)
    lengths = np.ones(len(alphabet), "<u4")

    batch_size = INITIAL_BATCH_SIZE
    while (n_free_symbols := np.iinfo(symbol_type).max + 1 - len(lengths)) and len(
        sequence
    ) > MIN_COUNT:
        pairs = _pack_adjacent_pairs(sequence)
        frequent_pairs = _most_frequent_pairs(pairs, min(batch_size, n_free_symbols))
        positions, pair_idx = _find_disjoint_occurrences(pairs, frequent_pairs)
        is_used = np.bincount(pair_idx, minlength=len(frequent_pairs)) > 0
        sequence[positions] = (len(lengths) + np.cumsum(is_used) - 1)[pair_idx]
        sequence = np.delete(sequence, positions + 1)

        new_rules = frequent_pairs[is_used].view(symbol_type).reshape(-1, 2)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(1, dtype="<u4")])
        if len(frequent_pairs) < batch_size and 100 * len(positions) < len(sequence):
            break
        batch_size *= 4
    return Grammar(
        alphabet.astype("<u4"), rules.ravel(), lengths[len(alphabet) :], sequence
    )


def _pack_adjacent_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one integer of twice the width."""
    width = sequence.itemsize
    return np.ndarray(
        len(sequence) - 1, f"<u{2 * width}", sequence, strides=width
    ).copy()


def _most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return the top ``limit`` pairs seen at least ``MIN_COUNT`` times, by ascending frequency."""
    sorted_pairs = np.sort(pairs)
    # Comparing at an offset of MIN_COUNT - 1 filters out pairs below the minimum count.
    sorted_pairs = sorted_pairs[MIN_COUNT - 1 :][
        sorted_pairs[MIN_COUNT - 1 :] == sorted_pairs[: 1 - MIN_COUNT]
    ]
    run_starts = np.flatnonzero(mark_run_starts(sorted_pairs))
    run_lengths = np.diff(run_starts, append=len(sorted_pairs))
    return sorted_pairs[run_starts[np.argsort(run_lengths, kind="stable")[-limit:]]]


def _find_disjoint_occurrences(
    pairs: np.ndarray, frequent_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions of non-overlapping matches and each one's index in ``frequent_pairs``."""
    pair_idx = _index_in(pairs, frequent_pairs)
    # Within a run of identical symbols, break ties in favour of even positions.
    priority = np.zeros(len(pairs) + 2, np.int32)
    priority[1:-1] = 2 * (pair_idx + 1)
    priority[1:-1:2] += 1
    is_selected = np.zeros(len(priority), bool)
    current = priority[1:-1]
    left = priority[:-2]
    right = priority[2:]
    for _ in range(2):
        is_selected[1:-1] |= (current > 1) & (current > left) & (current > right)
        current *= ~(is_selected[:-2] | is_selected[2:])
    positions = np.flatnonzero(is_selected[1:-1])
    return positions, pair_idx[positions]


def _index_in(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each value's index in ``keys`` using a hash table, returning -1 if not found.

    On a hash collision only the last key is found, so the others are deferred to a later pass.
    """
    table_bits = len(keys).bit_length() + 4

    def hash_to_slots(numbers: np.ndarray) -> np.ndarray:
        word_bits = 8 * numbers.itemsize
        return (
            numbers * (0x9E3779B97F4A7C15 >> 64 - word_bits)
        ) >> word_bits - table_bits

    hash_table = np.full(1 << table_bits, -1, np.int32)
    np.maximum.at(hash_table, hash_to_slots(keys), np.arange(len(keys), dtype=np.int32))
    candidate_idx = hash_table.take(hash_to_slots(values))
    is_match = np.append(keys, keys.dtype.type(0)).take(candidate_idx) == values
    return (candidate_idx + 1) * is_match - 1
