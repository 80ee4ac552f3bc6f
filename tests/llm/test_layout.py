"""Tests for source mixing and sharding."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from math import gcd

import pytest

from loadline.llm.jobs import weights_in_turn
from loadline.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    golden_stride,
    mix_sources,
)
from loadline.llm.sharding import ShardingConfig, shard_documents, write_shards
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, create_df

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def test_excess_from_capped_sources_is_redistributed_by_weight():
    assert compute_capped_targets(Fraction(120), [1, 2, 3, 0], [999, 70, 6, 999]) == [
        44,
        70,
        6,
        0,
    ]
    assert compute_capped_targets(Fraction(100), [1, 1], [0, 30]) == [0, 30]


@pytest.mark.parametrize("count", [1, 2, 6, 30_030, 10**11])
def test_golden_stride_visits_every_slot(count):
    assert gcd(golden_stride(count), count) == 1
    assert abs(golden_stride(count) - 0.6180339887498949 * count) <= 17


def test_every_schedule_prefix_matches_target_proportions(spark, as_on_a_cluster):
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["B"] * 150 + ["tiny"] * 5 + [None] * 100
    rows = [
        (doc_id, source, rng.randint(1, 90)) for doc_id, source in enumerate(sources)
    ]
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    remaining = sizes.total() - 3 * sizes["tiny"]
    targets = {
        "B": remaining / 4,
        "hot": remaining / 2,
        "tiny": 3 * sizes["tiny"],
        None: remaining / 4,
    }

    config = MixConfig(block_tokens=32)
    mix = mix_sources(create_df(spark, DOC_SIZE_SCHEMA, rows), weights_in_turn, config)
    slot_sizes = Counter()
    source_by_slot = {}
    sampled_tokens = Counter()
    for segment in mix.schedule.orderBy("slot", "place").collect():
        assert segment.place == slot_sizes[segment.slot]
        assert 0 <= segment.start < segment.stop <= rows[segment.doc_id][2]
        assert source_by_slot.setdefault(segment.slot, segment.source) == segment.source
        slot_sizes[segment.slot] += segment.stop - segment.start
        sampled_tokens[segment.source] += segment.stop - segment.start
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert sum(n_tokens != 32 for n_tokens in slot_sizes.values()) <= len(targets)
    assert sampled_tokens == {
        source: round(target) for source, target in targets.items()
    }

    running_counts = Counter()
    totals = Counter(source_by_slot.values())
    for slot, source in source_by_slot.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - totals[s] * (slot + 1) / len(slot_sizes)) < 4
            for s in totals
        )

    reordered_mix = mix_sources(
        create_df(spark, DOC_SIZE_SCHEMA, rows[::-1]).repartition(5),
        weights_in_turn,
        config,
    )
    assert_same_rows(reordered_mix.schedule, mix.schedule)
    copies = Counter(row.doc_id for row in mix.whole_documents().collect())
    for row in mix.documents.collect():
        assert row.target == pytest.approx(targets[row.source])
        assert abs(copies[row.doc_id] * row.size - row.taken) <= row.size / 2


def test_exceeding_max_sources_raises_instead_of_truncating(spark):
    docs = create_df(spark, DOC_SIZE_SCHEMA, [(n, str(n), 5) for n in range(4)])
    with pytest.raises(ValueError, match="more than 3 sources"):
        mix_sources(docs, weights_in_turn, MixConfig(max_sources=3))


@pytest.mark.parametrize(
    "splitting", [ShardingConfig(), ShardingConfig(samples_per_range=1)]
)
def test_shards_are_balanced_despite_skew_from_duplicates(spark, tmp_path, splitting):
    rng = random.Random(0)
    texts = [f"{n % 3_000} " + "x" * (n % 3_000 % 17) ** 2 for n in range(4_000)]
    texts += ["hot " * 30] * 2_000
    rng.shuffle(texts)
    docs = documents(spark, enumerate(texts))
    sharded_df = shard_documents(docs, 8, splitting)

    sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sharded_df.collect():
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.06 * min(
        sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot " * 30
    ]

    write_shards(
        shard_documents(docs.repartition(7), 8, splitting), f"{tmp_path}/shards"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(*sharded_df.columns), sharded_df
    )


def test_identical_rows_get_unique_slots(spark):
    sharded_df = shard_documents(documents(spark, [(1, generate_text(1, 9))] * 50), 4)
    assert sorted(row.slot for row in sharded_df.collect()) == list(range(50))
