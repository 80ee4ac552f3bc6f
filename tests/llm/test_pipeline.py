"""Tests for the corpus pipeline stages, in isolation and end to end."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from loadline.llm.documents import (
    DOCUMENT_COLUMNS,
    read_table,
    materialize_and_clean_shuffles,
)
from tests.llm import plainly
from tests.llm.corpus import make_edge_case_tables, write_corpus
from tests.support import assert_same_rows, collect_rows

TABLES = make_edge_case_tables()
ROWS = TABLES["documents"]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), TABLES)


@pytest.fixture
def applied(spark, data_dir):
    """Return a function that runs one stage on the edge-case rows, including extra columns."""

    def run_stage(stage):
        result = stage(spark, read_table(spark, data_dir, "documents"), data_dir)
        assert tuple(result.columns[:5]) == DOCUMENT_COLUMNS
        return collect_rows(result)

    return run_stage


def test_quality_filter_drops_only_low_quality_documents(applied):
    expected = [
        row
        for row in ROWS
        if not plainly.compute_text_metrics(row[1])[-1] and " | " not in row[1]
    ]
    assert_same_rows(applied(corpus_pipeline.filter_quality), expected)


def test_deduplicate_keeps_one_document_per_group(applied):
    groups = plainly.find_near_duplicate_groups(_get_ids_and_texts(ROWS), 80)
    expected = {row for row, (*_, is_kept) in zip(ROWS, groups) if is_kept}
    assert_same_rows(applied(corpus_pipeline.deduplicate), expected)


def test_decontaminate_drops_contaminated_documents(applied):
    expected = [
        row
        for row in ROWS
        if not plainly.measure_contamination(row[1], TABLES["benchmark"])[-1]
    ]
    assert len(expected) == len(ROWS) - 2
    assert_same_rows(applied(corpus_pipeline.decontaminate), expected)


def test_mix_upsamples_and_downsamples_whole_documents(applied):
    before = Counter(ROWS)
    after = Counter(applied(corpus_pipeline.mix))
    assert set(after) < set(before) and all(plainly.words(row[1]) for row in after)
    assert max(count / before[row] for row, count in after.items()) == 3


def test_shard_assigns_unique_slot_to_each_row(applied):
    sharded = applied(corpus_pipeline.shard)
    assert_same_rows([row[:5] for row in sharded], ROWS)
    assert len({row[-2:] for row in sharded}) == len(ROWS)


def test_run_applies_all_stages_in_order(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, data_dir))
    result = collect_rows(corpus_pipeline.run(spark, data_dir))
    assert_same_rows(result, docs)
    distinct_docs = list(set(_get_ids_and_texts(result)))
    assert len(distinct_docs) > 20 and all(
        group[-1] for group in plainly.find_near_duplicate_groups(distinct_docs, 80)
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, {}))
    assert (
        result.columns == [*DOCUMENT_COLUMNS, "size", "shard", "slot"]
        and result.isEmpty()
    )


def _get_ids_and_texts(rows):
    return [row[:2] for row in rows]
