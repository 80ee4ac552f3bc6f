"""Quality filtering using a hashed n-gram likelihood ratio and repetition rules.

Tokens (words and runs of punctuation) and their bigrams are hashed into buckets. One multinomial
over the buckets is fitted on trusted documents and another on the raw corpus (Xie et al., 2023).
A document's score is the mean log ratio of the two over its features: around zero or higher for
text that resembles the trusted set, and strongly negative for text dominated by features absent
from it. Only Spark SQL functions are used.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from string import punctuation, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.functions.aggregates import total
from loadline.llm.constants import constant_array
from loadline.llm.documents import (
    broadcast_if_small,
    select_key_and_text,
    disable_broadcast,
    text_or_empty,
    with_struct_fields,
    materialize_and_clean_shuffles,
)
from loadline.llm.words import (
    SPACED_WORD,
    bind,
    covered,
    gram_hashes,
    pair_hash,
    span,
    word_hashes,
    extract_words,
)
from loadline.operators.joins import lookup, union_all

# Matches a run of ASCII punctuation or a run of other non-whitespace characters. Case is preserved
# because all-caps text is a quality signal. Characters are listed explicitly because Java checks
# them with a single table lookup, whereas it tests named character classes sequentially.
FEATURE_TOKEN = f"[^{re.escape(whitespace + punctuation)}]+|[{re.escape(punctuation)}]+"
SYMBOL = r"[#*$%&|<>]"
# Log ratios are fixed-point in units of 1 / SCALE, so their sums are exact in any order.
SCALE = 10_000
_WEIGHT_SCALE = 1 << 20
_SIDES = ("trusted", "raw")
# Each text gets a bottom-k sketch of its word 4-gram hashes. The smallest few (anchors) serve as
# blocking keys. Candidates are near duplicates if they share _COPY_PERCENT of the larger sketch.
_SKETCH_HASHES = 32
_ANCHORS = 4
_COPY_PERCENT = 75
# An n-gram is packed into one sort key: its hash modulo a 32-bit prime, then its start position.
_HASH_PRIME, _START_BITS = 4_294_967_291, 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_score: float = -0.2


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with at least one label that has ``quality`` 1 and is not ``toxic``."""
    return docs.join(
        broadcast_if_small(_get_trusted_ids(labels)), "doc_id", "left_semi"
    )


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, n_buckets: int = 1 << 15, smoothing: float = 4.0
) -> list[int]:
    """Fit ``SCALE * ln(p_trusted / p_raw)`` for each bucket on all texts in both DataFrames.

    Each family of exact and near duplicates is weighted as a single text. Otherwise, a good text
    would score poorly just for being heavily duplicated in the raw corpus. Raw counts are scaled to
    the trusted total before ``smoothing`` is added to both, so rare buckets stay near zero. If
    either input has no text, all log ratios are zero. Collects one row per bucket to the driver.
    """
    texts = {"trusted": select_key_and_text(trusted), "raw": select_key_and_text(raw)}
    members = _assign_duplicate_families(
        union_all(texts[side].withColumn("side", F.lit(side)) for side in _SIDES)
    )

    def get_weighted_texts(side: str) -> DataFrame:
        side_members = members.filter(F.col("side") == side).withColumn(
            "is_trusted", F.lit(False)
        )
        return _add_family_weights(texts[side], side_members).select(
            "text", F.col("raw").alias(side)
        )

    return _compute_log_ratios(
        union_all(map(get_weighted_texts, _SIDES)), n_buckets, smoothing
    )


def fit_log_ratios_to_labels(
    docs: DataFrame, labels: DataFrame, n_buckets: int = 1 << 15, smoothing: float = 4.0
) -> list[int]:
    """Fit log ratios for the trusted subset of a corpus against the whole corpus.

    See :func:`fit_log_ratios` and :func:`filter_trusted_documents`. Labels are joined to ids only,
    and each text is counted once for both distributions, so texts are shuffled at most once however
    many are labelled. Duplicate labels are allowed. Labels with a null or unknown id are ignored.
    """
    texts = select_key_and_text(docs)
    trusted_ids = _get_trusted_ids(labels).withColumn("is_trusted", F.lit(True))
    members = lookup(
        _assign_duplicate_families(texts).withColumn("doc_id", F.col("key.doc_id")),
        trusted_ids,
        ["doc_id"],
    )
    return _compute_log_ratios(
        _add_family_weights(texts, members), n_buckets, smoothing
    )


def evaluate_quality(
    docs: DataFrame, log_ratios: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document in one scan, without a shuffle.

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of whitespace-separated words, their code
      points, and characters matching :data:`SYMBOL`;
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: number of words covered by n-grams that repeat within the text;
    * ``base_failed``: true if there are too few words, or too many in repeated n-grams;
    * ``score``: mean log ratio of the document's features, in nats;
    * ``kept``: true if ``base_failed`` is false and ``score >= min_score``.

    A null or empty text gets zero for all metrics and fails. Rows are evaluated independently, so
    ids and duplicate rows have no effect. Result columns overwrite input columns of the same name.
    """
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (
        with_struct_fields(
            docs, _quality_metrics(text_or_empty(), log_ratios, rules.repeat_window)
        )
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= rules.min_score))
    )


def _get_trusted_ids(labels: DataFrame) -> DataFrame:
    trusted_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    return trusted_labels.select("doc_id").distinct()


def _assign_duplicate_families(texts: DataFrame) -> DataFrame:
    """Replace each row's text with ``family``, the hash of a representative text it duplicates.

    Each anchor yields one candidate, its text with the minimum hash, so common anchors don't cause
    all-pairs comparisons. A text that matches no candidate forms its own family, shared only with
    its exact duplicates.
    """
    columns = {"text_hash": F.col("key.text_hash"), "sketch": _sketch(F.col("text"))}
    sketched_rows = materialize_and_clean_shuffles(
        texts.withColumns(columns).drop("text")
    )
    sketches = materialize_and_clean_shuffles(
        sketched_rows.select("text_hash", "sketch").distinct()
    )
    anchor = F.explode(F.slice("sketch", 1, _ANCHORS)).alias("anchor")
    anchors = sketches.select("text_hash", anchor)
    representatives = anchors.groupBy("anchor").agg(F.min("text_hash").alias("family"))
    candidate_pairs = materialize_and_clean_shuffles(
        lookup(anchors, disable_broadcast(representatives), ["anchor"], "inner")
        .filter(F.col("text_hash") != F.col("family"))
        .select("text_hash", "family")
        .distinct()
    )
    family_sketches = sketches.toDF("family", "their_sketch")
    pairs_with_sketch = lookup(
        candidate_pairs, disable_broadcast(sketches), ["text_hash"], "inner"
    )
    families = (
        lookup(
            pairs_with_sketch, disable_broadcast(family_sketches), ["family"], "inner"
        )
        .filter(_are_near_duplicates(F.col("sketch"), F.col("their_sketch")))
        .groupBy("text_hash")
        .agg(F.min("family").alias("family"))
    )
    with_family = lookup(
        sketched_rows.drop("sketch"), disable_broadcast(families), ["text_hash"]
    )
    family = F.coalesce("family", "text_hash")
    return materialize_and_clean_shuffles(
        with_family.withColumn("family", family).drop("text_hash")
    )


def _sketch(text: Column) -> Column:
    """Build a bottom-k sketch, rehashing because :func:`gram_hashes` values sort by first word."""
    hashes = F.transform(
        gram_hashes(extract_words(text), 4), lambda ngram_hash: F.xxhash64(ngram_hash)
    )
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, _SKETCH_HASHES)


def _are_near_duplicates(left: Column, right: Column) -> Column:
    """Check whether two sketches overlap by at least ``_COPY_PERCENT`` of the larger one.

    An excerpt does not match a much longer text, whose sketch is dominated by its other content.
    """
    n_shared = F.size(F.array_intersect(left, right))
    return 100 * n_shared >= _COPY_PERCENT * F.greatest(F.size(left), F.size(right))


def _add_family_weights(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Weight texts by inverse family size (``raw``) and inverse trusted count (``trusted``)."""
    family_counts = members.groupBy("family").agg(
        F.count("*").alias("all"), F.count_if("is_trusted").alias("good")
    )
    non_default_families = family_counts.filter(
        (F.col("all") > 1) | (F.col("good") > 0)
    )
    raw_weight = F.ceil(_WEIGHT_SCALE / F.col("all")).alias("raw")
    trusted_weight = F.when(
        F.col("is_trusted"), F.ceil(_WEIGHT_SCALE / F.col("good"))
    ).alias("trusted")
    weights = (
        lookup(members, non_default_families, ["family"], "inner")
        .select("key", trusted_weight, raw_weight)
        .distinct()
    )
    joined = texts.join(broadcast_if_small(weights), "key", "left")
    return joined.fillna({"trusted": 0, "raw": _WEIGHT_SCALE})


def _compute_log_ratios(
    weighted_texts: DataFrame, n_buckets: int, smoothing: float
) -> list[int]:
    weight_sums = [(total(side) / _WEIGHT_SCALE).alias(side) for side in _SIDES]
    counts = sorted(
        _extract_features(weighted_texts, n_buckets)
        .groupBy("bucket")
        .agg(*weight_sums)
        .collect()
    )
    trusted_total, raw_total = (sum(row[side] for row in counts) for side in _SIDES)
    log_ratios = [0] * n_buckets
    for row in counts if raw_total else []:
        expected = row["raw"] * trusted_total / raw_total
        ratio = (row["trusted"] + smoothing) / (expected + smoothing)
        log_ratios[row["bucket"]] = round(SCALE * math.log(ratio))
    return log_ratios


def _quality_metrics(text: Column, log_ratios: list[int], repeat_window: int) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(SPACED_WORD))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": bind(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
        }
        count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        return F.struct(*count_cols, _importance_score(text, log_ratios).alias("score"))

    return bind(extract_words(text), compute_metrics)


def _feature_buckets(
    prev_hash: Column, token_hash: Column, n_buckets: int
) -> list[Column]:
    """Return a token's unigram and bigram buckets. A null ``prev_hash`` defaults to 1."""
    return [
        token_hash % n_buckets,
        pair_hash(F.coalesce(prev_hash, F.lit(1)), token_hash) % n_buckets,
    ]


def _extract_features(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Explode texts into one row per feature.

    Avoiding higher-order functions lets codegen fuse hashing and counting into a single loop.
    """
    prev_token = F.get("tokens", F.col("at") - 1)
    bucket_cols = _feature_buckets(F.crc32(prev_token), F.crc32("token"), n_buckets)
    return (
        texts.withColumn(
            "tokens", F.explode(F.array(extract_words(F.col("text"), FEATURE_TOKEN)))
        )
        .select(*_SIDES, "tokens", F.posexplode("tokens").alias("at", "token"))
        .select(*_SIDES, F.explode(F.array(*bucket_cols)).alias("bucket"))
    )


def _importance_score(text: Column, log_ratios: list[int]) -> Column:
    lookup_table = constant_array(log_ratios)

    def mean_log_ratio(token_hashes: Column) -> Column:
        def score_token(token_hash: Column, idx: Column) -> Column:
            unigram_bucket, bigram_bucket = _feature_buckets(
                F.get(token_hashes, idx - 1), token_hash, len(log_ratios)
            )
            return lookup_table[unigram_bucket] + lookup_table[bigram_bucket]

        score_sum = F.aggregate(
            F.transform(token_hashes, score_token),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        return score_sum / F.greatest(2 * F.size(token_hashes), F.lit(1)) / SCALE

    return bind(word_hashes(extract_words(text, FEATURE_TOKEN)), mean_log_ratio)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _keep_duplicates_by(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return items whose key occurs more than once. Items must sort primarily by that key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            prev_key, next_key = (
                key_fn(F.get(sorted_items, idx + offset)) for offset in (-1, 1)
            )
            return key_fn(item).eqNullSafe(prev_key) | key_fn(item).eqNullSafe(next_key)

        return F.filter(sorted_items, is_duplicate)

    return bind(F.sort_array(items), filter_duplicates)


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams of ``width`` words.

    N-grams are compared by exact text, but the text is only built for those that share a hash.
    """

    def pack_ngram(ngram_hash: Column, start: Column) -> Column:
        return F.shiftleft(ngram_hash % _HASH_PRIME, _START_BITS) + start

    def unpack_ngram(packed: Column) -> Column:
        start = (packed % (1 << _START_BITS)).cast("int")
        ngram_text = F.concat_ws(" ", F.slice(words, start + 1, width))
        return F.struct(
            ngram_text.alias("words"), span(start, start + width).alias("span")
        )

    def count_covered_words(hashes: Column) -> Column:
        candidates = _keep_duplicates_by(
            F.transform(hashes, pack_ngram),
            lambda packed: F.shiftright(packed, _START_BITS),
        )
        duplicates = _keep_duplicates_by(
            F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
        )
        return F.when(
            _count_duplicates(hashes) > 0, covered(duplicates["span"])
        ).otherwise(0)

    return bind(gram_hashes(words, width), count_covered_words)
