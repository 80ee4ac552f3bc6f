"""Detect benchmark passages in training documents by winnowing (Schleimer et al., 2003).

The fingerprint of a window of ``t`` words is its minimum k-gram hash. It depends only on that
window, so two texts that share ``t`` consecutive words share a fingerprint, while adjacent windows
usually select the same one. Only fingerprints are joined. Each match is then expanded to the
surrounding windows, which are verified word for word. Only Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize_with_metrics
from loadline.llm.documents import (
    MAX_BROADCAST_ROWS,
    join_results,
    broadcast_if_small,
    select_key_and_text,
    text_or_empty,
    with_struct_fields,
    join_texts,
    materialize_and_clean_shuffles,
)
from loadline.llm.words import (
    BARE_WORD,
    bind,
    covered,
    fold_case,
    gram_hashes,
    reduce_sliding_windows,
    map_sliding_windows,
    span,
    word_count,
    extract_words,
)
from loadline.operators.joins import lookup


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    gram_size: int = 6,
    min_hit_percent: int = 5,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window_size`` consecutive words of an item, or all words of a shorter item. Case
    and ASCII punctuation are ignored. Every occurrence of every window is found.

    * ``hits``: the matches, as sorted, zero-based ``(start, stop)`` word offsets;
    * ``item_ids``: the items with a matching window, as sorted strings;
    * ``n_words`` and ``n_hit``: the total word count and the number of words covered by matches;
    * ``contaminated``: whether ``n_hit`` is nonzero and at least ``min_hit_percent`` of all words.

    Null and empty texts have no words, in either input. An item with a null id still matches but
    is not listed; duplicate items count once. Duplicate documents each get the result, and result
    columns overwrite input columns of the same name. Benchmark fingerprints are broadcast if there
    are at most ``max_broadcast_rows``; otherwise a shuffle join is used.
    """
    windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, window_size),
        guarantees=F.collect_set("guarantee"),
    )
    guarantees = sorted(metrics["guarantees"]) or [window_size]
    anchors = broadcast_if_small(
        _build_anchors(windows, guarantees, gram_size), max_broadcast_rows
    )
    candidates = materialize_and_clean_shuffles(
        _find_candidate_spans(select_key_and_text(docs), anchors, guarantees, gram_size)
    )
    matches = materialize_and_clean_shuffles(
        _verify_candidates(select_key_and_text(docs), candidates, windows)
    )

    hits = F.coalesce("hits", F.array())
    n_hit = F.col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    docs_with_counts = docs.withColumn(
        "n_words", word_count(fold_case(text_or_empty()), BARE_WORD)
    )
    return (
        join_results(docs_with_counts, matches)
        .withColumns({"hits": hits, "item_ids": F.coalesce("item_ids", F.array())})
        .withColumn("n_hit", covered(F.col("hits")))
        .withColumn("contaminated", is_contaminated)
    )


def winnow(words: Column, guarantee: int, gram_size: int) -> Column:
    """Select fingerprints such that every window of ``guarantee`` words contains one.

    In each ``(fingerprint, first, last)`` struct, ``first`` and ``last`` are the zero-based start
    offsets of the first and last consecutive windows that select the fingerprint.
    """

    def collapse_runs(min_hashes: Column) -> Column:
        def build_fingerprints(run_starts: Column) -> Column:
            def to_struct(first: Column, i: Column) -> Column:
                last = F.coalesce(F.get(run_starts, i + 1), F.size(min_hashes)) - 1
                fingerprint = min_hashes[first].alias("fingerprint")
                return F.struct(fingerprint, first.alias("first"), last.alias("last"))

            return F.transform(run_starts, to_struct)

        def index_if_run_start(min_hash: Column, index: Column) -> Column:
            return F.when(~min_hash.eqNullSafe(F.get(min_hashes, index - 1)), index)

        return bind(
            F.array_compact(F.transform(min_hashes, index_if_run_start)),
            build_fingerprints,
        )

    gram_size = min(gram_size, guarantee)
    return bind(
        reduce_sliding_windows(
            gram_hashes(words, gram_size), guarantee - gram_size + 1, F.least
        ),
        collapse_runs,
    )


def _normalized_words() -> Column:
    return extract_words(fold_case(text_or_empty()), BARE_WORD)


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Explode items into windows, each with a winnowing ``guarantee`` threshold that detects it.

    Short item lengths are rounded down to a power of two to limit winnowing passes per document.
    """

    def extract_windows(words: Column) -> Column:
        fits_one_window = F.size(words).between(1, window_size)
        return F.when(fits_one_window, F.array(words)).otherwise(
            map_sliding_windows(words, window_size, lambda w, _: w)
        )

    length = F.size("words")
    rounded_length = F.pow(2, F.length(F.bin(length)) - 1).cast("int")
    return benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(bind(_normalized_words(), extract_windows)).alias("words"),
    ).withColumn(
        "guarantee",
        F.when(length == window_size, window_size).otherwise(rounded_length),
    )


def _build_anchors(
    windows: DataFrame, guarantees: list[int], gram_size: int
) -> DataFrame:
    """Group windows by their first fingerprint and collect their distinct ``lengths``."""
    first_fingerprints = [
        F.when(
            F.col("guarantee") == guarantee,
            F.get(winnow(F.col("words"), guarantee, gram_size), 0),
        )
        for guarantee in guarantees
    ]
    return (
        with_struct_fields(windows, F.coalesce(*first_fingerprints))
        .groupBy("fingerprint")
        .agg(F.collect_set(F.size("words")).alias("lengths"))
    )


def _find_candidate_spans(
    texts: DataFrame, anchors: DataFrame, guarantees: list[int], gram_size: int
) -> DataFrame:
    """Collect, per document, the spans around fingerprint matches that may be benchmark windows."""
    fingerprints = bind(
        _normalized_words(),
        lambda w: F.concat(*(winnow(w, t, gram_size) for t in guarantees)),
    )
    return (
        lookup(
            texts.select("key", F.inline(fingerprints)),
            anchors,
            ["fingerprint"],
            "inner",
        )
        .withColumn("start", F.explode(F.sequence("first", "last")))
        .withColumn("length", F.explode("lengths"))
        .groupBy("key")
        .agg(
            F.collect_set(span(F.col("start"), F.col("start") + F.col("length"))).alias(
                "spans"
            )
        )
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return ``hits`` and ``item_ids`` for candidate spans that exactly match a benchmark window."""

    def extract_passages(words: Column) -> Column:
        def extract_passage(candidate: Column) -> Column:
            span_words = F.slice(
                words, candidate["start"] + 1, candidate["stop"] - candidate["start"]
            )
            return F.struct(
                candidate.alias("span"), F.concat_ws(" ", span_words).alias("passage")
            )

        return F.transform(
            F.filter("spans", lambda candidate: candidate["stop"] <= F.size(words)),
            extract_passage,
        )

    candidate_docs = join_texts(candidates, texts)
    candidate_passages = candidate_docs.select(
        "key", F.inline(bind(_normalized_words(), extract_passages))
    )
    benchmark_passages = windows.select(
        F.concat_ws(" ", "words").alias("passage"), "item_id"
    ).distinct()
    return (
        lookup(candidate_passages, benchmark_passages, ["passage"], "inner")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("span")).alias("hits"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
