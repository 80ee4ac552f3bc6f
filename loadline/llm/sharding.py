"""Range-partition documents into shards of nearly equal byte size using sampled splitters.

The sort key (``position``) is the text hash followed by the id hash, which randomizes the order and
keeps identical texts adjacent. A size-weighted sample of positions yields splitters that divide the
key space into many small ranges. Range sizes are computed exactly, and oversized ranges are
resampled and split again. Each shard is a contiguous run of whole ranges. Texts are shuffled only
once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadline.llm.constants import constant_array, search_sorted
from loadline.llm.documents import (
    temp_column_name,
    text_or_empty,
    materialize_and_clean_shuffles,
)


@dataclass(frozen=True)
class ShardingConfig:
    """Range granularity. ``max_ranges`` and ``samples_per_range`` limit what the driver collects.

    Identical texts stay in one shard unless they exceed ``max_group_share`` of its size.
    """

    ranges_per_shard: int = 64
    range_bytes: int = 128 << 20
    max_ranges: int = 1 << 16
    samples_per_range: int = 16
    max_group_share: float = 0.1


class _Position(NamedTuple):
    group: int
    member: int


class _Range(NamedTuple):
    number: int
    rows: int
    size: int
    low: _Position
    high: _Position


def shard_documents(
    docs: DataFrame, n_shards: int, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus 1), ``shard``, and a consecutive ``slot`` per shard.

    ``shard`` and ``slot`` are zero-based and depend only on the rows, not on their order. Null text
    is treated as empty. Texts are never split, so very long ones skew shard sizes, and small inputs
    leave some shards empty. Ids may be null; rows with the same id and text get adjacent slots.
    Result columns overwrite input columns of the same name.
    """
    if not 1 <= n_shards <= config.max_ranges:
        raise ValueError(f"there can be 1 to {config.max_ranges} shards")
    # Truncate hashes to 62 bits so they are non-negative and can be incremented without overflow.
    text_hash, id_hash = (
        F.shiftrightunsigned(F.xxhash64(column), 2)
        for column in (text_or_empty(), "doc_id")
    )
    position = F.struct(text_hash.alias("group"), id_hash.alias("member"))
    size = F.octet_length(text_or_empty()).cast("long") + 1
    position_stats = materialize_and_clean_shuffles(
        docs.groupBy(position.alias("position")).agg(
            F.count("*").alias("rows"), F.sum(size).alias("size")
        )
    )

    splitters: list[_Position] = []
    ranges = _collect_range_stats(position_stats, splitters)
    total_bytes = sum(r.size for r in ranges)
    target_ranges = max(
        n_shards * config.ranges_per_shard, total_bytes // config.range_bytes
    )
    target_bytes = total_bytes / min(target_ranges, config.max_ranges)
    while oversized := [
        r for r in ranges if r.size > 2 * target_bytes and r.low != r.high
    ]:
        samples = _sample_positions(
            position_stats,
            splitters,
            oversized,
            target_bytes / config.samples_per_range,
        )
        new_splitters = [
            splitter
            for r in oversized
            for splitter in _choose_splitters(r, samples[r.number], target_bytes)
        ]
        splitters = sorted({*splitters, *new_splitters})
        ranges = _collect_range_stats(position_stats, splitters)

    n_ranges = len(splitters) + 1
    shard_by_range = [0] * n_ranges
    slot_offsets = [0] * n_ranges
    shard_row_counts = Counter()
    for key_range, shard in _assign_ranges_to_shards(
        ranges, n_shards, config.max_group_share
    ):
        shard_by_range[key_range.number], slot_offsets[key_range.number] = (
            shard,
            shard_row_counts[shard],
        )
        shard_row_counts[shard] += key_range.rows

    position_col = temp_column_name()
    range_col = temp_column_name()
    index_in_range = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(position_col)) - 1
    )
    return (
        docs.withColumns({position_col: position, "size": size})
        .withColumn(range_col, _range_index(F.col(position_col), splitters))
        .withColumn("shard", constant_array(shard_by_range, "int")[F.col(range_col)])
        .withColumn(
            "slot", constant_array(slot_offsets)[F.col(range_col)] + index_in_range
        )
        .drop(position_col, range_col)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _range_index(position: Column, splitters: Sequence[_Position]) -> Column:
    splitter_dicts = [splitter._asdict() for splitter in splitters]
    return search_sorted(
        position, splitter_dicts, "struct<group: bigint, member: bigint>"
    )


def _collect_range_stats(
    position_stats: DataFrame, splitters: Sequence[_Position]
) -> list[_Range]:
    range_stats = position_stats.groupBy(
        _range_index(F.col("position"), splitters).alias("number")
    ).agg(F.sum("rows"), F.sum("size"), F.min("position"), F.max("position"))
    return sorted(
        _Range(range_index, n_rows, size, _Position(*low), _Position(*high))
        for range_index, n_rows, size, low, high in range_stats.collect()
    )


def _sample_positions(
    position_stats: DataFrame,
    splitters: Sequence[_Position],
    ranges: Sequence[_Range],
    bytes_per_sample: float,
) -> dict[int, list[tuple[_Position, float]]]:
    """Sample about one position per ``bytes_per_sample`` in each range, with its byte weight."""
    range_indices = {r.number for r in ranges}
    is_selected = constant_array(
        [i in range_indices for i in range(len(splitters) + 1)], "boolean"
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(len(splitters)), "position"), 11) / 2**53
    )
    sampled = (
        position_stats.filter(uniform_draw * bytes_per_sample < F.col("size"))
        .select(
            _range_index(F.col("position"), splitters).alias("number"),
            "position",
            "size",
        )
        .filter(is_selected[F.col("number")])
    )
    samples = defaultdict(list)
    for range_index, position, size in sampled.collect():
        samples[range_index].append((_Position(*position), max(size, bytes_per_sample)))
    return samples


def _choose_splitters(
    key_range: _Range, sample: list[tuple[_Position, float]], target_bytes: float
) -> list[_Position]:
    """Choose splitters at sample quantiles: between texts, or between ids if there is one text."""
    split_by_id = key_range.low.group == key_range.high.group

    def to_boundary(position: _Position) -> _Position:
        return position if split_by_id else _Position(position.group, 0)

    weights = Counter()
    for position, weight in sorted(sample):
        weights[to_boundary(position)] += weight
    splitters, cumulative_weight = [], 0.0
    for (text_hash, id_hash), weight in weights.items():
        if (
            cumulative_weight + weight
        ) // target_bytes > cumulative_weight // target_bytes:
            splitters.append(_Position(text_hash, id_hash))
        if weight >= target_bytes:
            splitters.append(
                _Position(text_hash, id_hash + 1)
                if split_by_id
                else _Position(text_hash + 1, 0)
            )
        cumulative_weight += weight
    return [
        splitter for splitter in splitters if key_range.low < splitter <= key_range.high
    ] or [to_boundary(key_range.high)]


def _assign_ranges_to_shards(
    ranges: Sequence[_Range], n_shards: int, max_group_share: float
) -> Iterator[tuple[_Range, int]]:
    """Assign each range to a shard by its byte midpoint, or that of its identical-text group."""
    total_bytes, cumulative_bytes = sum(r.size for r in ranges), 0
    for _, group in groupby(ranges, lambda r: r.low.group):
        group_ranges = list(group)
        keep_together = (
            sum(r.size for r in group_ranges)
            <= max_group_share * total_bytes / n_shards
        )
        for chunk in [group_ranges] if keep_together else [[r] for r in group_ranges]:
            size = sum(r.size for r in chunk)
            yield from (
                (r, (2 * cumulative_bytes + size) * n_shards // (2 * total_bytes))
                for r in chunk
            )
            cumulative_bytes += size
