"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby
from math import log10

SPACED = r"[^\x20\x09-\x0D]+"
BARE = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | None, pattern: str = SPACED) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def sliding_windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def locate_phrases(text: str | None) -> tuple:
    """Find licence phrases and return (n_words, n_base, first_word, last_word, base_labels)."""
    phrases = {
        "mit": "under the mit license",
        "apache-2": "apache license version 2",
        "cc-by-nc": "cc by nc",
    }
    tokens = words(text, BARE)
    matches = [
        (start, label)
        for label, phrase in phrases.items()
        for start, window in enumerate(sliding_windows(tokens, len(phrase.split())))
        if " ".join(window) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def measure_contamination(text: str | None, benchmark: list[tuple]) -> tuple:
    """Measure benchmark overlap and return (n_words, n_hit, sorted item IDs, contaminated)."""
    ids_by_ngram = defaultdict(set)
    for item_id, item_text in benchmark:
        if item_tokens := words(item_text, BARE):
            for ngram in sliding_windows(item_tokens, min(13, len(item_tokens))):
                ids_by_ngram[ngram].add(item_id)
    tokens = words(text, BARE)
    hits = set()
    item_ids = set()
    for width in {len(ngram) for ngram in ids_by_ngram}:
        for start, ngram in enumerate(sliding_windows(tokens, width)):
            if ngram in ids_by_ngram:
                hits.update(range(start, start + width))
                item_ids |= ids_by_ngram[ngram] - {None}
    return (
        len(tokens),
        len(hits),
        sorted(map(str, item_ids)),
        bool(hits) and 20 * len(hits) >= len(tokens),
    )


def compute_text_metrics(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    tokens = re.findall(SPACED, text)
    lines = [line for line in text.split("\n") if re.search(SPACED, line)]
    ngram_counts = Counter(sliding_windows(tokens, 5))
    repeated = set()
    for start, ngram in enumerate(sliding_windows(tokens, 5)):
        if ngram_counts[ngram] > 1:
            repeated.update(range(start, start + 5))
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    base_failed = len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        base_failed,
    )


def compute_unigram_scores(
    texts: list[str | None], train_texts: list[str | None]
) -> list[tuple]:
    """Return (n_tokens, n_known, train_tokens, base_score) per text. The end token is None."""
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(log10((freq + 0.5) / smoothed_total) for freq in freqs),
        )
        for freqs in (
            [counts[token] for token in [*words(text), None]] for text in texts
        )
    ]


def remove_duplicate_passages(rows: list[tuple], length: int = 50) -> list[tuple]:
    """Return (doc_id, n_bytes, n_removed, removed span count, remaining bytes) per row."""
    rows, first_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in rows:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(mask),
                sum(flag for flag, _ in groupby(mask)),
                kept_bytes,
            )
        )
    return results


def shingles(text: str | None) -> set[tuple]:
    tokens = words(text)
    return set(sliding_windows(tokens, min(5, len(tokens)))) if tokens else set()


def find_near_duplicate_groups(
    rows: list[tuple], threshold_percent: int
) -> list[tuple]:
    """Cluster by Jaccard similarity and return (doc_id, n_shingles, component_id, kept) per row."""
    sets, groups = [shingles(text) for _, text in rows], list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and groups[i] != groups[j]:
            overlap = len(left & right)
            if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap):
                groups = [
                    groups[i] if group == groups[j] else group for group in groups
                ]
    ids_by_group = defaultdict(set)
    for (doc_id, _), group in zip(rows, groups):
        ids_by_group[group] |= {doc_id} - {None}
    min_ids = [min(ids_by_group[group], default=None) for group in groups]
    return [
        (row[0], len(s), min_id, row[0] == min_id)
        for row, s, min_id in zip(rows, sets, min_ids)
    ]


def remove_duplicate_line_runs(
    texts: list[str], min_lines: int, min_words: int, min_documents: int | None = None
) -> list[str]:
    """Return the texts with duplicate line runs removed. Input must be ordered by doc_id."""
    seen, results, doc_freqs = set(), [], Counter()
    for text in texts:
        nonblank = [line for line in text.split("\n") if words(line)]
        doc_freqs.update(
            {
                run
                for width in range(1, min_lines + 1)
                for run in sliding_windows(nonblank, width)
            }
        )
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if words(line)]
        for width in range(1, min_lines + 1):
            for indices in sliding_windows(nonblank_indices, width):
                run = tuple(lines[i] for i in indices)
                is_long = width == min_lines or len(words(" ".join(run))) >= min_words
                is_common = (
                    min_documents is not None and doc_freqs[run] >= min_documents
                )
                if run in seen and (is_long or is_common):
                    removed_indices.update(range(indices[0], indices[-1] + 1))
                seen.add(run)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results
