"""Check every corpus job against a brute-force reference on edge-case, shared and empty data."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loadline.definitions import build_query
from loadline.llm import jobs
from tests.llm import plainly
from tests.llm.corpus import make_edge_case_tables, write_corpus
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    collect_rows,
    get_shared_data_dir,
)

NATIVE_JOBS = (jobs.benchmark_contamination, jobs.quality_verdicts, jobs.line_dedup)
JOBS = (
    jobs.near_duplicate_groups,
    jobs.language_model_scores,
    jobs.passage_dedup,
    jobs.token_round_trip,
    jobs.licence_scan,
    jobs.source_mix,
    jobs.balanced_shards,
    *NATIVE_JOBS,
)


@pytest.fixture(scope="module", params=["odd", "shared", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "shared":
        return get_shared_data_dir("sf0.001")
    tables = make_edge_case_tables() if request.param == "odd" else {}
    return write_corpus(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="module")
def docs(data_dir):
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Yield a result lookup by job. Jobs run concurrently because each uses only one core."""

    def run_job(job):
        result = job(spark, data_dir)
        plan = get_physical_plan(result)
        assert "Cartesian" not in plan and "NestedLoop" not in plan
        assert job not in NATIVE_JOBS or ("Python" not in plan and "Arrow" not in plan)
        return result.toArrow()

    with ThreadPoolExecutor(5) as pool:
        futures = {job: pool.submit(run_job, job) for job in JOBS}
        yield lambda job: futures[job].result()


@pytest.mark.parametrize(
    "job", [jobs.benchmark_contamination, jobs.near_duplicate_groups]
)
def test_job_matches_reference_sql(result_of, data_dir, job):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = pa.table(conn.sql(build_query(job.__name__)))
    assert result_of(job).schema.names == expected.schema.names
    assert result_of(job).schema.types == expected.schema.types
    assert_same_rows(result_of(job), expected)


def test_licence_scan(result_of, docs):
    result = result_of(jobs.licence_scan)
    expected = [(doc_id, *plainly.locate_phrases(text)) for doc_id, text in docs]
    assert_same_rows(result.drop_columns(["labels", "score"]), expected)
    for row in result.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert row["score"] == bool(row["labels"])


def test_token_round_trip(result_of, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
    result = result_of(jobs.token_round_trip).sort_by("start")
    assert_same_rows(result.drop_columns("start"), expected)
    columns = result.to_pydict()
    assert columns["start"] == [0, *accumulate(columns["n_tokens"])][:-1]
    assert columns["doc_id"] == sorted(
        columns["doc_id"], key=lambda x: (x is not None, x)
    )


def test_benchmark_contamination(result_of, docs, data_dir):
    benchmark = [
        (row["item_id"], row["text"]) for row in read_rows(data_dir, "benchmark")
    ]
    expected = []
    for doc_id, text in docs:
        n_words, n_hit, item_ids, contaminated = plainly.measure_contamination(
            text, benchmark
        )
        digest = plainly.sha256(",".join(item_ids).encode())
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, contaminated))
    assert_same_rows(result_of(jobs.benchmark_contamination), expected)


def test_language_model_scores(result_of, docs):
    holdout_mask = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id, _ in docs
    ]
    texts = [text for _, text in docs]
    scores = plainly.compute_unigram_scores(
        texts, [text for text, held_out in zip(texts, holdout_mask) if not held_out]
    )
    expected = [
        (row[0], held_out, *score)
        for row, held_out, score in zip(docs, holdout_mask, scores)
    ]
    result = result_of(jobs.language_model_scores)
    assert_same_rows(result.drop_columns("score"), expected)
    assert all(-np.inf < score < 0 for score in result["score"].to_pylist())


def test_passage_dedup(result_of, docs):
    expected = [
        (*counts, plainly.sha256(kept_bytes))
        for *counts, kept_bytes in plainly.remove_duplicate_passages(docs)
    ]
    assert_same_rows(result_of(jobs.passage_dedup), expected)


def test_source_mix(result_of, data_dir):
    rows = read_rows(data_dir, "documents")
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(plainly.words(row["text"]))
    result = result_of(jobs.source_mix)
    expected = [
        (r["doc_id"], len(plainly.words(r["text"])), sizes[r["source"]]) for r in rows
    ]
    assert_same_rows(result.select(["doc_id", "size", "source_size"]), expected)

    sampled_tokens = Counter()
    for _, size, source_size, target, n_sampled in collect_rows(result):
        assert 0 <= n_sampled <= 3 * size and target <= 3 * source_size
        sampled_tokens[source_size, target] += n_sampled
    assert all(
        abs(total - target) <= 0.5 for (_, target), total in sampled_tokens.items()
    )
    assert sum(target for _, target in sampled_tokens) == pytest.approx(sizes.total())


def test_near_duplicate_groups(result_of, docs):
    assert_same_rows(
        result_of(jobs.near_duplicate_groups),
        plainly.find_near_duplicate_groups(docs, 85),
    )


def test_balanced_shards(result_of, docs):
    result = result_of(jobs.balanced_shards)
    slots_by_shard = defaultdict(list)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded
    ]
    assert_same_rows(result.drop_columns(["shard", "slot"]), expected)
    for shard, slot in collect_rows(result.select(["shard", "slot"])):
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) <= set(range(8))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_quality_verdicts(result_of, docs):
    result = result_of(jobs.quality_verdicts)
    expected = [(doc_id, *plainly.compute_text_metrics(text)) for doc_id, text in docs]
    assert_same_rows(result.drop_columns(["kept", "score"]), expected)
    for row in result.to_pylist():
        if row["base_failed"] or 3 * row["n_symbols"] > row["n_words"]:
            assert not row["kept"]
        elif row["n_symbols"] == 0 and row["n_words"] > 100:
            assert row["kept"]


def test_line_dedup(result_of, docs):
    distinct_docs = sorted(set(docs), key=lambda row: (row[0] is None, row[0] or 0))
    texts = [text or "" for _, text in distinct_docs]
    cleaned = dict(
        zip(distinct_docs, plainly.remove_duplicate_line_runs(texts, 3, 3, 5))
    )
    expected = [(row[0], None if row[1] is None else cleaned[row]) for row in docs]
    assert_same_rows(result_of(jobs.line_dedup).select(["doc_id", "text"]), expected)
