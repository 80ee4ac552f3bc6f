"""Tests for passage and line-run deduplication."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadline import folders
from loadline.llm.burrows_wheeler import MAX_SHARD_BYTES, merge, transform
from loadline.llm.documents import select_key_and_text
from loadline.llm.line_runs import RunThresholds, delete_repeated_runs
from loadline.llm.repeated_passages import SizeLimits, remove_repeated_passages
from loadline.llm.shared_pieces import find_shared_pieces
from tests.llm import plainly
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.support import assert_same_rows, collect_rows

SHARDS = st.lists(st.sampled_from([0, 97, 255]), min_size=1, max_size=90).map(bytes)


def assert_merge_sorts(shards, depth):
    transforms, rotations = [], []
    for shard in shards:
        bwt, starts = transform(np.frombuffer(shard, np.uint8), depth)
        repeated_shard = shard * (depth // len(shard) + 2)
        transforms.append(bwt)
        rotations += [repeated_shard[start : start + depth] for start in starts]
    interleave, lcp = merge(transforms, depth)
    merged = [rotations[row] for row in interleave]
    assert sorted(interleave) == list(range(len(rotations))) and merged == sorted(
        rotations
    )
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


@settings(deadline=None, database=None)
@given(st.lists(SHARDS, min_size=1, max_size=4), st.sampled_from([1, 7, 19, 50, 60]))
def test_merging_transforms_sorts_all_rotations(shards, depth):
    assert_merge_sorts(shards, depth)


def test_max_size_shard_does_not_overflow_sort_keys():
    shard = random.Random(0).randbytes(MAX_SHARD_BYTES)
    assert_merge_sorts([shard, shard[100:900]], 50)


def run_passage_dedup(spark, rows, *options):
    result = remove_repeated_passages(documents(spark, rows), *options)
    return result.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed)", "kept_bytes"
    )


def test_removes_only_full_passages_seen_in_earlier_documents(spark):
    text_a, text_b = (random.Random(seed).randbytes(40).hex() for seed in (1, 2))
    rows = [
        (5, f"{text_a}|{text_a}"),
        (6, f"({text_a[:49]})"),
        (7, f"<{text_a[:50]}{text_a[30:]}>"),
        (1, text_b[:40]),
        (2, text_b[40:]),
        (3, text_b),
    ]
    expected = [
        (doc_id, len(text), 0, 0, text.encode()) for doc_id, text in rows if doc_id != 7
    ]
    assert_same_rows(
        run_passage_dedup(spark, rows), [*expected, (7, 102, 100, 1, b"<>")]
    )


@pytest.mark.parametrize("length", [11, 50])
def test_finds_hot_passages_split_across_work_units(spark, as_on_a_cluster, length):
    rng = random.Random(1)
    footer = generate_text(1, 25)
    original = generate_text(2, 200)
    texts = [
        f"{generate_text(10 + n, 20)} {footer[rng.randrange(60):]} {generate_text(n, 5)}"
        for n in range(150)
    ]
    texts += [original] * 60 + [
        apply_random_edits(original, seed, 4) for seed in range(60)
    ]
    texts += [
        "ab" * 40_000,
        "ba" * 30,
        "é" * 25,
        "é" * 26,
        generate_text(3, 6_000),
        generate_text(3, 5_000),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    limits = SizeLimits(block_bytes=20_000, unit_bytes=20_000, unit_pieces=20)
    result = run_passage_dedup(spark, rows, length, limits)
    assert_same_rows(result, plainly.remove_duplicate_passages(rows, length))


def test_leftover_files_are_smaller_than_input_for_repetitive_corpus(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "shared_folder", lambda spark: str(tmp_path))
    rng = random.Random(2)
    phrases = [rng.randbytes(60).hex() for _ in range(300)]
    rows = [(doc_id, " ".join(rng.choices(phrases, k=30))) for doc_id in range(40)]
    assert_same_rows(
        run_passage_dedup(spark, rows), plainly.remove_duplicate_passages(rows, 50)
    )
    bytes_on_disk = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < bytes_on_disk < sum(len(text) for _, text in rows) / 5


def test_finds_passages_when_processed_in_multiple_batches(spark):
    rng = random.Random(3)
    phrases = [rng.randbytes(100).hex() for _ in range(3)]
    rows = [(doc_id, " ".join(rng.choices(phrases, k=20))) for doc_id in range(60)]
    result = run_passage_dedup(
        spark, rows, 50, SizeLimits(unit_pieces=200, turn_bytes=1)
    )
    assert_same_rows(result, plainly.remove_duplicate_passages(rows, 50))


def test_emits_only_shared_text_as_long_pieces(spark):
    texts = [random.Random(seed).randbytes(5_000).hex() for seed in (0, 0, 1, 2, 3)]
    pieces = find_shared_pieces(
        select_key_and_text(documents(spark, enumerate(texts))), 50, 1 << 20
    ).collect()
    assert {piece.key.doc_id for piece in pieces} == {0, 1}
    assert 20_000 <= sum(len(piece.piece) for piece in pieces) < 21_000


def test_unrelated_common_phrases_do_not_cause_partition_skew(spark):
    rng = random.Random(6)
    phrases = [rng.randbytes(40).hex() for _ in range(400)]
    rows = [
        (
            doc_id,
            "".join(
                phrase + rng.randbytes(30).hex() for phrase in rng.sample(phrases, 20)
            ),
        )
        for doc_id in range(400)
    ]
    limits = SizeLimits(block_bytes=50_000)
    pieces = find_shared_pieces(
        select_key_and_text(documents(spark, rows)), 50, limits.block_bytes
    )
    assert (
        max(count for _, count in collect_rows(pieces.groupBy("home").count()))
        < limits.unit_pieces
    )
    result = run_passage_dedup(spark, rows, 50, limits)
    assert_same_rows(result, plainly.remove_duplicate_passages(rows, 50))


def test_removes_entire_line_runs_after_first_occurrence(spark):
    paragraph = generate_text(1, 50, per_line=50)
    rows = [
        (1, f"a\nb\nc\nd\n{paragraph}"),
        (2, "w\na\nb\ny"),
        (3, "x\n\na\nb\n \nc\nd\n\nz"),
        (4, f"p\n{paragraph}\nq"),
        (5, "e\nf\ng\nh\ne\nf\ng"),
        (None, "e\nf\ng"),
    ]
    result = delete_repeated_runs(documents(spark, rows))
    assert_same_rows(
        result.select(
            "doc_id", "text", "n_lines", "n_removed", "removed.start", "removed.stop"
        ),
        [
            (*rows[0], 5, 0, [], []),
            (*rows[1], 4, 0, [], []),
            (3, "x\n\n\nz", 9, 5, [2], [7]),
            (4, "p\nq", 3, 1, [1], [2]),
            (5, "e\nf\ng\nh", 7, 3, [4], [7]),
            (None, "", 3, 3, [0], [3]),
        ],
    )


@pytest.mark.parametrize(
    "least", [RunThresholds(1, 50), RunThresholds(3, 7), RunThresholds(5, 50)]
)
def test_winnowing_finds_all_duplicate_runs(spark, as_on_a_cluster, least):
    rng = random.Random(4)
    lines = ["", " ", *(generate_text(n, 1 + n) for n in range(6))]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)]
    result = delete_repeated_runs(documents(spark, enumerate(texts)), least)
    cleaned = [
        text for _, text in sorted(collect_rows(result.select("doc_id", "text")))
    ]
    assert cleaned == plainly.remove_duplicate_line_runs(
        texts, least.lines, least.words
    )


@pytest.mark.parametrize(
    ("footer", "holders", "goes"),
    [
        ("All rights reserved.", 2, True),
        ("Share this\nPrint", 2, True),
        ("Advertisement", 5, True),
        ("Yes.", 4, False),
    ],
)
def test_removes_standalone_footers_but_keeps_coincidental_repeats(
    spark, footer, holders, goes
):
    # The footers are synthetic. Each row is duplicated but still counts as one document.
    bodies = [generate_text(seed, 30) for seed in range(holders)]
    rows = [(doc_id, f"{body}\n{footer}") for doc_id, body in enumerate(bodies)]
    expected = [rows[0], *enumerate(bodies[1:], 1)] if goes else rows
    result = delete_repeated_runs(documents(spark, 2 * rows))
    assert_same_rows(result.select("doc_id", "text"), 2 * expected)


def test_removes_short_runs_by_document_frequency(spark, as_on_a_cluster):
    rng = random.Random(5)
    lines = ["", *(generate_text(n, 1 + n % 3) for n in range(150))]
    weights = [1 / rank for rank in range(1, len(lines) + 1)]
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randrange(15))) for _ in range(120)
    ]
    result = delete_repeated_runs(documents(spark, enumerate(texts)))
    cleaned = [
        text for _, text in sorted(collect_rows(result.select("doc_id", "text")))
    ]
    assert cleaned == plainly.remove_duplicate_line_runs(texts, 3, 3, 5)
