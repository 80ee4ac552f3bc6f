from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadline.llm import tokenizing
from loadline.llm.pair_grammar import compress
from loadline.llm.token_store import read_tokens, write_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_df, collect_rows

FRAGMENTS = [*" \n\t\r,.'sa1é×÷!😀語  \u0085　 \x1c", "<|endoftext|>", "ll", "  "]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_encoding_matches_reference(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_pre_tokenization_preserves_token_ids(texts):
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    assert_encoding_matches_reference(tokenizing.encoder_for(tokenizer_json), texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_with_bounded_cache(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 150)
    encoder = tokenizing.Encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    for seed in range(6):
        assert_encoding_matches_reference(
            encoder, [generate_text(seed, 80), *EDGE_CASE_TEXTS[1:]]
        )
        assert len(encoder.known) <= 150


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=60), st.integers(1, 40), st.data()
)
def test_grammar_extracts_arbitrary_slices(pattern, repeats, data):
    ids = np.array(pattern * repeats) * 20_000
    grammar = compress(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()
    assert grammar.extract(0, len(ids)).tolist() == ids.tolist()


def test_repeated_pattern_compresses_to_few_nested_rules():
    grammar = compress(np.tile([7, 7, 7, 8, 9], 20_000))
    assert len(grammar.sequence) + len(grammar.rules) < 100
    assert grammar.lengths.max() > 5_000


@pytest.mark.parametrize("alphabet", [49_000, 200_000])
def test_symbols_never_overflow(alphabet):
    ids = np.tile(np.random.default_rng(0).permutation(alphabet), 6)
    grammar = compress(ids)
    assert len(grammar.sequence) < 0.8 * len(ids)
    assert np.array_equal(grammar.extract(0, len(ids)), ids)


def test_sharded_store_supports_full_and_filtered_reads(spark, tmp_path):
    rows = [(doc_id * 7 % 101, generate_text(doc_id % 9, 150)) for doc_id in range(101)]
    docs = documents(spark, rows)
    write_tokens(docs, str(tmp_path), get_tokenizer_path(), 50_256, shard_bytes=20_000)
    tokenizer = tokenizing.encoder_for(
        Path(get_tokenizer_path()).read_text(encoding="utf-8")
    ).tokenizer
    expected, offset = [], 0
    for doc_id, text in sorted(rows):
        ids = np.array([*tokenizer.encode(text).ids, 50_256], "<u4")
        expected.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)

    assert sorted(collect_rows(read_tokens(spark, str(tmp_path)))) == expected
    doc_ids_df = create_df(
        spark, "doc_id bigint", [(0,), (41,), (42,), (42,), (100,), (555,), (None,)]
    )
    filtered_rows = sorted(collect_rows(read_tokens(spark, str(tmp_path), doc_ids_df)))
    assert filtered_rows == [expected[doc_id] for doc_id in (0, 41, 42, 100)]
    shards = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert (
        len(shards) > 4
        and sum(len(shard.sequence) for shard in shards) < 2 * 0.7 * offset
    )
