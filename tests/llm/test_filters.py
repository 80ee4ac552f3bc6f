"""Tests for quality filtering and benchmark decontamination."""

from __future__ import annotations

import math
import random
from zlib import crc32

import pytest

from loadline.llm import jobs
from loadline.llm.decontamination import find_contamination
from loadline.llm.quality import (
    SCALE,
    fit_log_ratios,
    fit_log_ratios_to_labels,
    evaluate_quality,
    filter_trusted_documents,
)
from tests.llm import plainly
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_tables,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    get_shared_data_dir,
)


def test_quality_predictions_match_held_out_labels(spark):
    docs, labels = (
        jobs.read_table(spark, get_shared_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    trusted_df = filter_trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    scored_df = evaluate_quality(docs, fit_log_ratios(trusted_df, docs))
    assert "Exchange" not in get_physical_plan(scored_df)
    held_out_df = scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    predictions = held_out_df.select("quality", "kept").collect()
    assert sum(row.quality == 0 for row in predictions) > 5
    assert all(row.kept == bool(row.quality) for row in predictions)


def test_keeps_high_quality_text_regardless_of_duplicate_count(spark):
    texts = [generate_text(seed, 300) for seed in range(200)]
    texts += [generate_text(500, 300)] * 60 + [
        apply_random_edits(generate_text(500, 300), seed, 1) for seed in range(60)
    ]
    texts += [generate_text(seed, 300).replace(" ", " ~~ ") for seed in range(600, 610)]
    docs = documents(spark, enumerate(texts))
    scored_df = evaluate_quality(
        docs, fit_log_ratios(docs.filter("doc_id < 100"), docs)
    )
    assert sorted(row.doc_id for row in scored_df.filter("NOT kept").collect()) == list(
        range(320, 330)
    )


def test_indented_junk_texts_are_not_treated_as_duplicates(spark):
    # The junk is synthetic: uppercase prose, which never appears in the trusted texts.
    junk = [f"{8 * ' '}{generate_text(seed, 100).upper()}" for seed in range(600, 700)]
    docs = documents(
        spark, enumerate([*(generate_text(seed, 300) for seed in range(200)), *junk])
    )
    scored_df = evaluate_quality(
        docs, fit_log_ratios(docs.filter("doc_id < 100"), docs)
    )
    assert sorted(row.doc_id for row in scored_df.filter("NOT kept").collect()) == list(
        range(200, 300)
    )


def test_shared_footer_does_not_downweight_unrelated_texts(spark, as_on_a_cluster):
    texts = [
        f"{generate_text(seed, 40)} mark{seed}\n{generate_text(900, 20)}"
        for seed in range(100)
    ]
    raw_df = documents(spark, enumerate(texts))
    trusted_df = documents(spark, [(0, "other")])
    n_buckets = 1 << 20
    ratios = fit_log_ratios(trusted_df, raw_df, n_buckets, smoothing=1e-3)
    n_tokens = sum(len(text.replace(".", " .").split()) for text in texts)
    singleton_ratio = round(SCALE * math.log(1e-3 / (1 / n_tokens + 1e-3)))
    assert (
        max(ratios[crc32(b"mark%d" % seed) % n_buckets] for seed in range(100))
        == singleton_ratio
    )


def test_fitting_to_labels_matches_fitting_to_trusted_documents(spark, as_on_a_cluster):
    tables = make_edge_case_tables()
    docs = documents(spark, [row[:2] for row in tables["documents"]])
    labels = create_df(
        spark, "doc_id bigint, quality int, toxic int", 2 * tables["labels"]
    )
    ratios = fit_log_ratios_to_labels(docs, labels)
    assert any(ratios) and ratios == fit_log_ratios(
        filter_trusted_documents(docs, labels), docs
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    assert crc32(b"plumless") == crc32(b"buckeroo")
    collisions = [("plumless", "buckeroo"), ("plumless", "buckeroo", "plumless")]
    docs = documents(
        spark,
        enumerate(" ".join(f"a b {w} c d" for w in words) for words in collisions),
    )
    assert_same_rows(
        evaluate_quality(docs, [0]).select("doc_id", "n_repeat_words"),
        [(0, 0), (1, 10)],
    )


def test_falls_back_to_rules_without_trusted_documents(spark):
    distinct = [f"w{n}" for n in range(40)]
    repeated = "a b c d e"
    texts = [
        distinct[:9],
        distinct[:10],
        [repeated, *distinct, repeated],
        [repeated, *distinct[1:], repeated],
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    scored_df = evaluate_quality(docs, fit_log_ratios(docs.limit(0), docs))
    assert_same_rows(
        scored_df.select("doc_id", "n_repeat_words", "score", "kept"),
        [
            (0, 0, 0.0, False),
            (1, 0, 0.0, True),
            (2, 10, 0.0, True),
            (3, 10, 0.0, False),
        ],
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000_000])
def test_winnowing_finds_all_matching_ngrams_of_any_length(
    spark, as_on_a_cluster, max_broadcast_rows
):
    rng = random.Random(max_broadcast_rows)
    items = [
        " ".join(rng.choices("abc", k=length)) for length in [*range(5, 16), 13, 40, 40]
    ]
    items += ["solo", "a duo", "b c trio", "a " * 20]
    benchmark = [(f"item-{i}", text) for i, text in enumerate(items)]

    def make_text():
        parts = [
            rng.choice(items)[rng.randrange(4) * 2 :][: rng.randrange(60)]
            for _ in range(3)
        ]
        return " ".join([*parts, *rng.choices("abcx", k=rng.randrange(60))])

    rows = [(doc_id, make_text()) for doc_id in range(150)]
    result = find_contamination(
        documents(spark, rows),
        create_df(spark, "item_id string, text string", benchmark),
        max_broadcast_rows=max_broadcast_rows,
    )
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        [
            (doc_id, *plainly.measure_contamination(text, benchmark))
            for doc_id, text in rows
        ],
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = generate_text(1, 13)
    rows = [
        (n_words, f"{generate_text(2, n_words - 13)} {item}") for n_words in (260, 261)
    ]
    benchmark = create_df(spark, "item_id int, text string", [(1, item)])
    result = find_contamination(documents(spark, rows), benchmark)
    assert_same_rows(
        result.select("doc_id", "hits.start", "contaminated"),
        [(260, [247], True), (261, [248], False)],
    )
