from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from loadline.llm import near_duplicates, shingle_sets
from loadline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import plainly
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows


def run_near_duplicate_detection(spark, rows, config):
    return find_near_duplicates(documents(spark, rows), config).drop("text")


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_sketches_are_dense_and_approximate_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(
        0, 2**63, (200, size * 5 // 4), np.uint64
    )
    left, right = (
        shingle_sets.sketch(sets.ravel(), np.full(200, size), 256)
        for sets in (hashes[:, :size], hashes[:, -size:])
    )
    assert (left != shingle_sets.EMPTY_BIN).all()
    estimates = (left == right).mean(1)
    assert estimates.mean() == pytest.approx(0.6, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(0.6 * 0.4 / 256)


def test_single_element_fills_every_bin():
    sketches = shingle_sets.sketch(np.array([5], np.uint64), np.array([0, 1, 0]), 256)
    assert (sketches != shingle_sets.EMPTY_BIN).sum(1).tolist() == [0, 256, 0]


def test_shared_shingle_counts_match_exact_intersections(monkeypatch):
    monkeypatch.setattr(shingle_sets, "MATRIX_CELLS", 100)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(apply_random_edits(generate_text(1, 90), seed, seed) for seed in range(6)),
    ]
    sets = [plainly.shingles(text) for text in texts]
    expected = [[len(left & right) for right in sets] for left in sets]
    assert shingle_sets.count_shared_shingles(pa.array(texts), 5).tolist() == expected


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{n}" for n in range(104)]
    rows = list(
        enumerate(" ".join(words[: n_shingles + 4]) for n_shingles in (100, 85, 73, 62))
    )
    expected = [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 73, 0, False),
        (3, 62, 3, True),
    ]
    assert_same_rows(
        run_near_duplicate_detection(spark, rows, SimilarityConfig(percent=85)),
        expected,
    )


def test_finds_all_matches_when_candidates_span_many_tiles(spark, as_on_a_cluster):
    original = generate_text(1, 200)
    boilerplate = generate_text(2, 100)
    texts = [original] * 50 + [
        apply_random_edits(original, seed, 1) for seed in range(40)
    ]
    heavily_edited = [apply_random_edits(original, seed, 5) for seed in range(100, 160)]
    texts += heavily_edited + [
        apply_random_edits(text, 7, 1) for text in heavily_edited[:20]
    ]
    texts += [f"{boilerplate} {generate_text(seed, 30)}" for seed in range(200, 260)]
    rows = list(zip(random.Random(0).sample(range(1_000), len(texts)), texts))
    result = run_near_duplicate_detection(
        spark, rows, SimilarityConfig(percent=85, tile_texts=4)
    )
    assert_same_rows(result, plainly.find_near_duplicate_groups(rows, 85))


def test_compares_across_tiles_when_all_sketches_share_a_bucket(spark, monkeypatch):
    original_sketched = near_duplicates._sketched

    def sketch_into_single_bucket(*args):
        return original_sketched(*args).selectExpr(
            "* EXCEPT (buckets)", "array(1L) AS buckets"
        )

    monkeypatch.setattr(near_duplicates, "_sketched", sketch_into_single_bucket)
    texts = [
        apply_random_edits(generate_text(seed % 25, 120), seed, 1) for seed in range(45)
    ] + ["one two", "ONE two"]
    rows = list(enumerate(texts))
    result = run_near_duplicate_detection(spark, rows, SimilarityConfig(tile_texts=5))
    assert_same_rows(result, plainly.find_near_duplicate_groups(rows, 80))


def test_keeps_exactly_one_row_per_group(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (3, text_a),
        (3, text_a),
        (4, apply_random_edits(text_a, 1, 1)),
        (None, text_a),
        (3, text_b),
        (8, ""),
        (9, None),
    ]
    result = drop_near_duplicates(
        documents(spark, rows).selectExpr("*", "1 AS key", "2 AS kept")
    )
    expected = [(3, text_a), (3, text_b), (8, ""), (9, None)]
    assert_same_rows(result, [(*row, 1, 2) for row in expected])
