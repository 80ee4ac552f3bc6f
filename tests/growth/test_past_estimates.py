"""Scalability tests for rebuilding point-in-time estimates for past runs."""

from __future__ import annotations

from datetime import datetime

from loadline.effort.jobs import estimates_as_of_runs
from tests.growth.sessions import DAYS, ENTRIES, TIMESHEETS
from tests.support import assert_same_rows, count_exchange_rows, write_tables


def test_shuffle_size_does_not_grow_with_run_count(spark, tmp_path, as_on_a_cluster):
    runs = [(month, datetime(2023, month, 10)) for month in range(1, 13)]
    data_dir = write_tables(
        tmp_path, time_entries=ENTRIES, timesheets=TIMESHEETS, plan_runs=runs
    )
    result = estimates_as_of_runs(spark, data_dir)
    assert count_exchange_rows(result) < 2.5 * len(ENTRIES)
    expected = [
        (run_id, name, "x", 2.0, DAYS) for run_id, _ in runs for *_, name in TIMESHEETS
    ]
    assert_same_rows(result, expected)


def test_entries_saved_after_last_run_are_not_shuffled(
    spark, tmp_path, as_on_a_cluster
):
    runs = [(1, datetime(2022, 1, 11))]
    data_dir = write_tables(
        tmp_path, time_entries=ENTRIES, timesheets=TIMESHEETS, plan_runs=runs
    )
    result = estimates_as_of_runs(spark, data_dir)
    assert count_exchange_rows(result) < len(ENTRIES) / 5
    assert_same_rows(result, [(1, name, "x", 2.0, 10) for *_, name in TIMESHEETS])
