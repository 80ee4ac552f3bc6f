"""Scalability tests for merging fetched timesheets. All responses are synthetic."""

from __future__ import annotations

import pytest

from loadline.history.merges import TimesheetHistory
from loadline.sources import records, responses
from tests.support import (
    assert_same_rows,
    create_df,
    count_exchange_rows,
    make_response,
    scanned_rows,
    write_rows,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def make_timesheet(key, *entry_keys):
    return {
        "TimeSheetKey": key,
        "TimeEntries": [{"timeSheetKey": entry_key} for entry_key in entry_keys],
    }


def get_current_timesheets(spark, *timesheet_lists):
    rows = [
        make_response(n, "timesheet", str(n), timesheets)
        for n, timesheets in enumerate(timesheet_lists)
    ]
    return responses.decode_latest(create_df(spark, "api_responses", rows), "timesheet")


def test_entries_are_flattened_once(spark, tmp_path, monkeypatch, counting_reads):
    latest_responses = get_current_timesheets(
        spark, [make_timesheet("a", "a", "unknown", None)]
    )
    entries, rows_read = counting_reads(records.time_entries(latest_responses))
    monkeypatch.setattr(records, "time_entries", lambda _: entries)
    TimesheetHistory(spark, str(tmp_path)).merge(latest_responses)
    assert rows_read.value == 3


def test_timesheets_and_entries_share_one_scan_of_response_bodies(spark, tmp_path):
    rows = [
        make_response(n, "timesheet", str(n), [make_timesheet(str(n), str(n))])
        for n in range(20)
    ]
    write_rows(tmp_path / "landed.parquet", "api_responses", rows)
    latest_responses = responses.decode_latest(
        spark.read.parquet(str(tmp_path / "landed.parquet")), "timesheet"
    )
    changes = TimesheetHistory(spark, str(tmp_path / "history"))._changes(
        latest_responses
    )
    assert scanned_rows(changes) == len(rows)


def test_latest_merge_is_read_without_shuffle(spark, tmp_path):
    history = TimesheetHistory(spark, str(tmp_path))
    history.start_from(
        create_df(spark, "time_entries", [{"timesheet_key": key} for key in "ab"])
    )
    history.merge(get_current_timesheets(spark, [make_timesheet("a", *["a"] * 100)]))
    merged = history.rows().select("timesheet_key", "origin")
    assert count_exchange_rows(merged) < 10
    assert_same_rows(merged, [("b", "stored"), *[("a", "fetched")] * 100])


def test_merge_handles_edge_case_keys_and_empty_fetches(spark, tmp_path):
    history = TimesheetHistory(spark, str(tmp_path))
    stored_entries = [{"timesheet_key": key} for key in (None, None, "", "a", "A")]
    history.start_from(create_df(spark, "time_entries", stored_entries))
    first_payload = [
        make_timesheet("a", "a", "a", "b"),
        make_timesheet(None, None, "a", "A"),
        None,
    ]
    history.merge(
        get_current_timesheets(
            spark,
            first_payload,
            [make_timesheet("a"), make_timesheet("b"), make_timesheet("", "")],
            [],
        )
    )
    expected = [(key, "stored") for key in (None, None, "A")]
    expected += [(key, "fetched") for key in ("a", "a", "a", "b", "")]
    assert_same_rows(history.rows().select("timesheet_key", "origin"), expected)
    assert_same_rows(history.set_aside().select("timesheet_key"), [(None,), ("A",)])
    history.merge(get_current_timesheets(spark))
    assert_same_rows(history.rows().select("timesheet_key", "origin"), expected)
    assert history.set_aside().isEmpty()


def test_skewed_entry_key_is_split_across_partitions(spark, tmp_path, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    history = TimesheetHistory(spark, str(tmp_path))
    history.merge(
        get_current_timesheets(
            spark,
            *([make_timesheet(str(n), str(n), *[None] * 2000)] for n in range(30)),
        )
    )
    rows_per_file = (
        history.set_aside()
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    row_counts = [row["count"] for row in rows_per_file.collect()]
    assert max(row_counts) < sum(row_counts) == 30 * 2000
