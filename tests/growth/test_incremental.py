"""Scalability tests for merging a batch into stored estimates."""

from __future__ import annotations

from datetime import datetime

import pytest

from loadline.history import incremental
from loadline.history.incremental import EstimateTable
from tests.growth.sessions import DAYS, SINGLE_CLIENT_ENTRIES, TIMESHEETS
from tests.support import assert_same_rows, create_df, count_exchange_rows, scanned_rows


@pytest.mark.usefixtures("as_on_a_cluster", "batches_are_large")
def test_large_late_batch_shuffles_stored_daily_totals_once(spark, tmp_path, written):
    table = EstimateTable(spark, str(tmp_path), 2)
    timesheets = create_df(spark, "timesheets", TIMESHEETS)
    for batch_id, entries in enumerate(
        [SINGLE_CLIENT_ENTRIES, SINGLE_CLIENT_ENTRIES[::2]]
    ):
        table.apply(batch_id, create_df(spark, "time_entries", entries), timesheets)
    assert count_exchange_rows(written["estimates"]) < 2 * len(SINGLE_CLIENT_ENTRIES)
    assert_same_rows(
        table.estimates(), [(name, "x", "x", 3.0, DAYS) for *_, name in TIMESHEETS]
    )


@pytest.mark.usefixtures("as_on_a_cluster", "batches_are_large")
def test_large_batch_scans_each_stored_row_once(spark, tmp_path, written, monkeypatch):
    table = EstimateTable(spark, str(tmp_path), 2)
    timesheets = create_df(spark, "timesheets", TIMESHEETS)
    january_entries = [
        entry
        for entry in SINGLE_CLIENT_ENTRIES
        if entry["work_date"] < datetime(2022, 2, 1)
    ]
    with monkeypatch.context() as patch:
        for action in ("count", "collect"):
            patch.setattr(
                type(timesheets),
                action,
                lambda _: pytest.fail("an extra pass over rows"),
            )
        for batch_id, entries in enumerate([january_entries, SINGLE_CLIENT_ENTRIES]):
            table.apply(batch_id, create_df(spark, "time_entries", entries), timesheets)
    assert scanned_rows(written["estimates"]) == len(SINGLE_CLIENT_ENTRIES) + len(
        january_entries
    ) + len(TIMESHEETS)


@pytest.mark.parametrize("few_sums", [-1, 100])
def test_large_and_small_batches_agree_on_edge_cases(
    spark, tmp_path, monkeypatch, few_sums
):
    monkeypatch.setitem(vars(incremental), "FEW_SUMS", few_sums)
    entry = SINGLE_CLIENT_ENTRIES[0]
    february = datetime(2022, 2, 1)
    null_key_entries = [
        {**entry, key: None} for key in ("work_date", "client_name", "task_key")
    ]
    batches = [
        null_key_entries,
        [{**entry, "actual_hours": None}, {**entry, "timesheet_key": None}],
        [],
        [
            entry,
            entry,
            {**entry, "work_date": february, "actual_hours": float("nan")},
            *null_key_entries,
        ],
    ]
    owners = [
        TIMESHEETS[0],
        TIMESHEETS[0],
        (None, "key", "no sheet"),
        ("sheet 0", "key", None),
    ]
    table = EstimateTable(spark, str(tmp_path), 2)
    timesheets = create_df(spark, "timesheets", owners)
    for batch_id, entries in enumerate(batches):
        table.apply(batch_id, create_df(spark, "time_entries", entries), timesheets)
    expected = [("person 0", "x", "x", 2.0, 2), ("no sheet", "x", "x", 2.0, 1)]
    assert_same_rows(table.estimates(), expected)
