"""Scalability tests for streaming estimate updates."""

from __future__ import annotations

from datetime import datetime

import pytest

from loadline.streaming.entries import EstimateFeed
from tests.growth.sessions import DAYS, SINGLE_CLIENT_ENTRIES, TIMESHEETS
from tests.support import assert_same_rows, create_df, count_exchange_rows, write_rows


@pytest.mark.usefixtures("as_on_a_cluster", "batches_are_large")
def test_restarted_feed_shuffles_stored_daily_totals_once(spark, tmp_path, written):
    input_dir = tmp_path / "inbox"
    timesheets = create_df(spark, "timesheets", TIMESHEETS)
    for batch_id in range(2):
        write_rows(
            input_dir / f"{batch_id}.parquet", "time_entries", SINGLE_CLIENT_ENTRIES
        )
        feed = EstimateFeed(spark, str(tmp_path / "feed"), timesheets)
        feed.catch_up(str(input_dir))
    assert count_exchange_rows(written["estimates"]) < 2.5 * len(SINGLE_CLIENT_ENTRIES)
    assert_same_rows(
        feed.result(), [(name, "x", "x", 4.0, DAYS) for *_, name in TIMESHEETS]
    )


@pytest.mark.usefixtures("as_on_a_cluster", "batches_are_large")
def test_new_months_and_timesheets_are_not_reshuffled(
    spark, tmp_path, written, counting_reads
):
    timesheets, rows_read = counting_reads(create_df(spark, "timesheets", TIMESHEETS))
    input_dir = tmp_path / "inbox"
    feed = EstimateFeed(spark, str(tmp_path / "feed"), timesheets)
    first_batch = [
        entry
        for entry in SINGLE_CLIENT_ENTRIES
        if entry["work_date"] <= datetime(2022, 1, 10)
    ]
    second_batch = [
        entry for entry in SINGLE_CLIENT_ENTRIES if entry["timesheet_key"] != "sheet 0"
    ]
    for batch_id, entries in enumerate([first_batch, second_batch]):
        write_rows(input_dir / f"{batch_id}.parquet", "time_entries", entries)
        feed.catch_up(str(input_dir))
    updated_rows = [
        (name, "x", "x", 2.0 * (DAYS + 10) / DAYS, DAYS) for *_, name in TIMESHEETS[1:]
    ]
    assert_same_rows(feed.result(), [("person 0", "x", "x", 2.0, 10), *updated_rows])
    assert count_exchange_rows(written["estimates"]) < len(second_batch) / 2
    assert written["estimates"].count() == len(updated_rows)
    assert rows_read.value == len(TIMESHEETS)
