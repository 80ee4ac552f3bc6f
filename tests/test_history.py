"""Tests for merges and change detection across fetches, using synthetic responses."""

from __future__ import annotations

import random

import pytest

from loadline.definitions import build_query
from loadline.history import changes
from loadline.history.incremental import EstimateTable
from loadline.history.merges import TaskTable, TimesheetHistory
from loadline.sources import conform, responses
from loadline.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    read_rows,
    make_response,
)


def decode_responses(spark, *rows):
    return responses.decode(
        create_df(spark, "api_responses", rows), rows[0]["endpoint"]
    )


def test_merge_fully_replaces_refetched_timesheets_and_is_idempotent(spark, tmp_path):
    stored = [
        {"timesheet_key": key}
        for key in ("edited", "edited", "emptied", "untouched", None)
    ]
    timesheets = [
        {"TimeSheetKey": "edited", "TimeEntries": [{"timeSheetKey": "edited"}, {}]},
        {"TimeSheetKey": "emptied", "TimeEntries": [{"timeSheetKey": "untouched"}]},
        {"TimeSheetKey": "new", "TimeEntries": [{"timeSheetKey": "new"}] * 2},
        {"TimeSheetKey": None},
    ]
    responses_df = responses.get_latest_valid(
        decode_responses(spark, make_response(1, "timesheet", "ana", timesheets))
    )
    for _ in range(2):
        history = TimesheetHistory(spark, str(tmp_path))
        history.start_from(create_df(spark, "time_entries", stored))
        history.merge(responses_df)
        assert_same_rows(
            history.rows().select("timesheet_key", "origin"),
            [(key, "fetched") for key in ("edited", "new", "new")]
            + [(key, "stored") for key in ("untouched", None)],
        )
        assert_same_rows(
            history.set_aside().select("timesheet_key"), [(None,), ("untouched",)]
        )


def test_merge_deletes_project_tasks_on_empty_list_but_not_on_failure(spark, tmp_path):
    stored = create_df(
        spark, "project_tasks", [("old", p) for p in ("emptied", "failed", "changed")]
    )
    responses_df = decode_responses(
        spark,
        make_response(1, "tasks", "emptied", []),
        make_response(2, "tasks", "failed", [], status=502),
        make_response(3, "tasks", "changed", [{"taskKey": "new"}]),
    )
    table = TaskTable(spark, str(tmp_path))
    table.start_from(conform.conform_tasks(stored))
    table.merge(responses.get_latest_valid(responses_df))
    merged = table.rows().select("source_project", "task_key")
    assert_same_rows(merged, [("failed", "old"), ("changed", "new")])


def test_detects_only_tracked_changes_between_last_two_fetches(spark):
    old_tasks = [
        {"taskKey": "same", "planStart": "2024-04-01", "description": "a"},
        {"taskKey": "renamed", "taskName": "Copy"},
        {"taskKey": "gone"},
        {"taskName": "no key"},
    ]
    new_tasks = [
        {"taskKey": "same", "planStart": "2024-04-01T00:00:00Z", "description": "b"},
        {"taskKey": "same", "taskName": "a later repeat"},
        {"taskKey": "renamed"},
        {"taskKey": "blank"},
    ]
    responses_df = decode_responses(
        spark,
        make_response(7, "tasks", "p", [{"taskKey": "long ago"}], "2024-02-01"),
        make_response(1, "tasks", "p", old_tasks),
        *[make_response(2, "tasks", "p", new_tasks)] * 2,
        make_response(3, "tasks", "p", "<html>"),
        *[make_response(4, "tasks", "fetched once", new_tasks)] * 2,
    )
    assert_same_rows(
        changes.detect_task_changes(responses_df).select(
            "task_key", "change", "old_task_name"
        ),
        [
            ("renamed", "changed", "Copy"),
            ("gone", "removed", None),
            ("blank", "added", None),
        ],
    )


def test_removed_then_reassigned_user_has_two_history_rows(spark, as_on_a_cluster):
    def make_snapshot(response_id, day, *user_names, status=200):
        task = {"taskUser": [{"taskKey": "t", "userName": name} for name in user_names]}
        return make_response(
            response_id, "tasks", "p", [task], f"2024-03-0{day}", status
        )

    responses_df = decode_responses(
        spark,
        make_snapshot(9, 1, "ana", "ben", "ben", None),
        make_snapshot(8, 2, status=502),
        make_snapshot(6, 3, "ana", "outdone"),
        make_snapshot(7, 3, "ben"),
        make_snapshot(1, 4, "ana", "ben"),
    )
    march_1 = at("2024-03-01")
    march_3 = at("2024-03-03")
    march_4 = at("2024-03-04")
    assert_same_rows(
        changes.build_assignment_history(responses_df).select(
            "user_name", "valid_from", "valid_to"
        ),
        [("ana", march_1, march_3), ("ana", march_4, None), ("ben", march_1, None)],
    )


def test_incremental_estimates_match_full_recompute(spark, messy_data, tmp_path):
    entries = read_rows(messy_data, "time_entries")
    random.Random(2).shuffle(entries)
    batches = {0: entries[:900], 4: [], 5: entries[900:2000], 9: entries[2000:]}
    timesheets = Tables(spark, messy_data)["timesheets"]

    def apply_batch(batch_id):
        batch = create_df(spark, "time_entries", batches.get(batch_id, []))
        return EstimateTable(spark, str(tmp_path)).apply(batch_id, batch, timesheets)

    assert [apply_batch(n) for n in (0, 4, 5, 5, 0, 9)] == [
        True,
        True,
        True,
        False,
        False,
        True,
    ]
    with pytest.raises(ValueError):
        apply_batch(7)
    stored = EstimateTable(spark, str(tmp_path)).estimates()
    assert_matches_sql(stored, build_query("client_estimates"), messy_data)
