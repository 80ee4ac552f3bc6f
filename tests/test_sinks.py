from __future__ import annotations

import random
import shutil
from datetime import date
from pathlib import Path

import pytest

from loadline import Period, folders
from loadline.history.batches import append_batches
from loadline.sinks.batch_store import BatchStore, Table
from loadline.sinks.destination import Destination
from tests.support import assert_same_rows, at, create_df, collect_rows

EARLY = Period.containing(date(2024, 3, 1))
LATE = Period.containing(date(2024, 3, 15))


def make_csv_edge_cases():
    """Generate strings that stress CSV quoting, escaping, encoding and null handling."""
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\0",
        "#",
        "é🎬",
        "﻿",
        "'",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(1, 5))) for _ in range(3000)]
    return [*texts, None, "", "null", "\\N", "007", "text", "word " * 50_000]


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    texts = make_csv_edge_cases()
    rows = list(zip(texts, reversed(texts), texts[1:] + [None])) + [(None, None, None)]
    written_df = Destination(spark, str(tmp_path), "csv").replace(
        "table", create_df(spark, "text string, b string, c string", rows)
    )
    assert_same_rows(written_df, rows)


def test_csv_round_trips_single_column(spark, tmp_path):
    rows = [(text,) for text in make_csv_edge_cases() if text is not None]
    df = create_df(spark, "text string", rows)
    written_df = Destination(spark, str(tmp_path), "csv").replace("table", df)
    assert_same_rows(written_df, rows)


def test_csv_round_trips_timestamps_doubles_and_arrays(spark, tmp_path):
    rows = [
        (at("2024-03-10 02:30:00.000001"), 1 / 3, ["a,b", None]),
        (at("0001-01-01"), -1e-300, []),
        (None, None, None),
    ]
    df = create_df(
        spark, "time timestamp_ntz, hours double, labels array<string>", rows
    )
    assert_same_rows(
        Destination(spark, str(tmp_path), "csv").replace("table", df), rows
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_snapshot_is_fully_overwritten_by_empty_dataframe(spark, tmp_path, file_format):
    destination = Destination(spark, str(tmp_path), file_format)
    df = create_df(spark, "project string", [("a",)])
    for snapshot_df, period in [(df, EARLY), (df, LATE), (df.limit(0), EARLY)]:
        destination.replace("plan", snapshot_df, period)
    assert collect_rows(destination.read("plan", EARLY)) == []
    assert collect_rows(destination.read_snapshots("plan")) == [
        ("a", LATE.first_day, "Late March 2024")
    ]


@pytest.mark.parametrize("name", ["", "..", "a/b", "snapshots"])
def test_rejects_unsafe_or_reserved_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Destination(spark, str(tmp_path)).replace(name, spark.range(1))


def test_append_batches_evolves_schema_and_is_idempotent(spark, tmp_path):
    narrow_df = create_df(
        spark, "batch string, a int", [("2024-01-01", 1), ("2024-01-01", 1)]
    )
    wide_df = create_df(
        spark, "b string, batch string, a int", [("x", "2024-01-02", 2)]
    )
    assert append_batches([wide_df.limit(0)], str(tmp_path)).columns == wide_df.columns
    append_batches([narrow_df, wide_df], str(tmp_path))
    assert_same_rows(
        append_batches([narrow_df], str(tmp_path)),
        [("2024-01-01", 1, None), ("2024-01-01", 1, None), ("2024-01-02", 2, "x")],
    )


LOG_TABLE = Table("log", "key string, value int")
LATEST_TABLE = Table("latest", "key string, value int", ("key",), bucketed_by=("key",))
GROUPS_TABLE = Table(
    "groups", "key string, value int", ("key",), replaced_by=LATEST_TABLE
)


@pytest.mark.parametrize("compact_every", [2, 64])
def test_store_appends_upserts_and_replaces_groups(spark, tmp_path, compact_every):
    store = BatchStore(
        spark, str(tmp_path), [LOG_TABLE, LATEST_TABLE, GROUPS_TABLE], compact_every
    )
    assert collect_rows(store.read(GROUPS_TABLE)) == []
    batches = [
        {
            GROUPS_TABLE: [("a", 0), ("a", 0), ("b", 0), ("c", 0), (None, 0)],
            LOG_TABLE: [("a", 0)],
        },
        {GROUPS_TABLE: [("b", 1)], LATEST_TABLE: [("b", 1), ("c", 1)]},
        {
            GROUPS_TABLE: [("b", 2), ("b", 3)],
            LATEST_TABLE: [("b", 2)],
            LOG_TABLE: [("a", 2)],
        },
    ]
    for batch_id, changes in enumerate(batches):
        with store.batch(batch_id) as write:
            write(
                {
                    table: create_df(spark, table.schema, rows)
                    for table, rows in changes.items()
                }
            )
    assert_same_rows(store.read(LOG_TABLE), [("a", 0), ("a", 2)])
    assert_same_rows(store.read(LATEST_TABLE), [("b", 2), ("c", 1)])
    assert_same_rows(
        store.read(GROUPS_TABLE), [("a", 0), ("a", 0), ("b", 2), ("b", 3), (None, 0)]
    )
    keys_df = create_df(spark, "key string", [("b",), ("c",)])
    assert_same_rows(store.read(GROUPS_TABLE, keys_df), [("b", 2), ("b", 3)])


def test_key_lookup_prunes_partitions(spark, tmp_path):
    rows = [(None, -1), *((str(n), n) for n in range(99))]
    with BatchStore(spark, str(tmp_path), [LATEST_TABLE], buckets=7).batch(0) as write:
        write({LATEST_TABLE: create_df(spark, LATEST_TABLE.schema, rows)})
    reopened_store = BatchStore(spark, str(tmp_path), [LATEST_TABLE], buckets=3)
    assert len(reopened_store.read(LATEST_TABLE).inputFiles()) == 7
    for key, value in [("42", 42), (None, -1)]:
        result = reopened_store.read(
            LATEST_TABLE, create_df(spark, "key string", [(key,)])
        )
        assert len(result.inputFiles()) == 1 and collect_rows(result) == [(key, value)]


def test_store_works_after_expired_files_are_deleted(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), [LOG_TABLE, LATEST_TABLE], compact_every=2)
    for batch_id in range(5):
        with store.batch(batch_id) as write:
            write(
                dict.fromkeys(
                    store.tables, create_df(spark, LOG_TABLE.schema, [("a", batch_id)])
                )
            )
        for path in map(Path, store.expired()):
            shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert store.last_batch() == 4
    assert (
        len(list(tmp_path.glob("latest/*"))) == len(list(tmp_path.glob("log/*"))) == 2
    )
    assert_same_rows(store.read(LOG_TABLE), [("a", n) for n in range(5)])
    assert collect_rows(store.read(LATEST_TABLE)) == [("a", 4)]


def test_interrupted_batch_is_not_committed(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), [LOG_TABLE])
    with pytest.raises(InterruptedError), store.batch(0) as write:
        write({LOG_TABLE: create_df(spark, LOG_TABLE.schema, [("lost", 0)])})
        raise InterruptedError
    assert store.last_batch() == -1
    with store.batch(0) as write:
        write({LOG_TABLE: create_df(spark, LOG_TABLE.schema, [("kept", 0)])})
    assert collect_rows(store.read(LOG_TABLE)) == [("kept", 0)]
    with pytest.raises(ValueError), store.batch(0):
        pass


def test_staged_tables_are_written_to_shared_folder_and_cleaned_up(spark):
    shared_dir = folders.shared_folder(spark)
    with folders.staged(spark, spark.range(3)) as staged_df:
        (dir_name,) = {file.split("/")[-2] for file in staged_df.inputFiles()}
        assert dir_name in folders.list_directory(spark, shared_dir)
    assert dir_name not in folders.list_directory(spark, shared_dir)
