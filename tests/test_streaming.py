"""Test that streaming results match batch results regardless of ordering, batching or crashes."""

from __future__ import annotations

import random
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from loadline.definitions import build_query
from loadline.session import ROCKSDB_STATE_CONF
from loadline.sinks import batch_store
from loadline.sources.tables import Tables
from loadline.streaming.answers import TaskSetFeed, TimeEntryFeed
from loadline.streaming.calls import (
    EndpointHealthMonitor,
    FetchRunMonitor,
    QuotaMonitor,
)
from loadline.streaming.entries import PeriodHoursFeed
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    read_rows,
    make_response,
    collect_rows,
    write_rows,
)

HOUR = timedelta(hours=1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write each batch of rows to the input directory and process it with a new job instance."""
    input_dir = tmp_path / "inbox"

    def process_batches(make_job, *batches):
        for rows in batches:
            job = make_job(spark, str(tmp_path / "job"))
            write_rows(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
                job.source,
                rows,
            )
            job.catch_up(str(input_dir))
        return job

    return process_batches


def dst_day_timestamp(time):
    """Return a timestamp on the day DST starts in the session time zone (2:00 skips to 3:00)."""
    return at(f"2024-03-10 {time}")


def make_call(call_id, time, key=None, endpoint="report", status=200):
    return (
        call_id,
        key,
        endpoint,
        dst_day_timestamp(time),
        status,
        10 * call_id,
        dst_day_timestamp("23:00"),
    )


def test_stale_response_does_not_restore_deleted_entries(deliver):
    def make_timesheet(task_name):
        return [{"TimeEntries": [{"taskName": task_name}] * 2}]

    malformed = make_response(9, "timesheet", "ben", "<html>", "2024-03-09")
    feed = deliver(
        TimeEntryFeed,
        [
            make_response(1, "timesheet", "ana", make_timesheet("a")),
            make_response(2, "timesheet", "ben", make_timesheet("b")),
            malformed,
        ],
        [
            make_response(5, "timesheet", "ana", []),
            make_response(6, "timesheet", "ben", make_timesheet("newer")),
        ],
        [
            make_response(4, "timesheet", "ana", make_timesheet("late")),
            malformed,
            malformed,
        ],
    )
    assert (
        collect_rows(feed.result().select("employee_key", "task_name"))
        == [("ben", "newer")] * 2
    )
    assert collect_rows(feed.quarantine().select("response_id", "outcome")) == [
        (9, "malformed_json")
    ]


def test_task_set_feed_handles_out_of_order_responses_from_both_endpoints(
    deliver, messy_data
):
    responses = read_rows(messy_data, "api_responses")
    random.Random(4).shuffle(responses)
    feed = deliver(TaskSetFeed, responses[::3], responses[1::3], responses[2::3])
    assert_matches_sql(feed.result(), build_query("fetched_task_set"), messy_data)


@pytest.fixture(params=["before the marker", "after the marker"])
def crash_on(request, deliver, monkeypatch):
    """Run a job that crashes after writing the given rows, before Spark commits the batch."""
    create_marker = batch_store.create_marker

    def crash(*args):
        if request.param == "after the marker":
            create_marker(*args)
        raise InterruptedError

    def run_with_crash(make_job, rows):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(batch_store, "create_marker", crash)
            deliver(make_job, rows)

    return run_with_crash


def test_period_hours_are_counted_exactly_once_after_crash(
    spark, deliver, crash_on, messy_data
):
    entries = read_rows(messy_data, "time_entries")
    make_feed = partial(
        PeriodHoursFeed, timesheets=Tables(spark, messy_data)["timesheets"]
    )
    crash_on(make_feed, entries[::2])
    assert_matches_sql(
        deliver(make_feed, entries[1::2]).result(),
        build_query("period_hours"),
        messy_data,
    )


def test_late_calls_are_windowed_by_event_time_and_deduplicated_after_crash(
    deliver, crash_on
):
    make_monitor = partial(EndpointHealthMonitor, lateness=2 * HOUR)
    crash_on(make_monitor, [make_call(1, "02:00"), make_call(2, "03:00", status=429)])
    monitor = deliver(
        make_monitor,
        [make_call(1, "02:00"), make_call(3, "02:59:59.999999", status=None)],
    )
    assert_same_rows(
        monitor.result().drop("endpoint"),
        [
            (dst_day_timestamp("02:00"), 2, 1, 0, 20.0, 30),
            (dst_day_timestamp("03:00"), 1, 1, 1, 20.0, 20),
        ],
    )


@pytest.mark.parametrize(
    "state_store", [{}, ROCKSDB_STATE_CONF], ids=["heap", "rocksdb"]
)
def test_late_call_merges_two_fetch_runs(deliver, set_conf, state_store):
    set_conf(state_store)
    monitor = deliver(
        partial(FetchRunMonitor, lateness=HOUR),
        [
            make_call(1, "02:00"),
            make_call(2, "02:30", endpoint="task"),
            make_call(3, "02:45:00.000001"),
        ],
        [
            make_call(4, "02:15", status=502),
            make_call(1, "02:00"),
            make_call(5, "09:00", "b", "task", None),
        ],
    )
    expected_closed = [
        (None, dst_day_timestamp("02:00"), dst_day_timestamp("02:30"), 3, 2, 1),
        (
            None,
            dst_day_timestamp("02:45:00.000001"),
            dst_day_timestamp("02:45:00.000001"),
            1,
            1,
            0,
        ),
    ]
    assert_same_rows(monitor.closed_runs(), expected_closed)
    assert_same_rows(
        monitor.result(),
        [
            *expected_closed,
            ("b", dst_day_timestamp("09:00"), dst_day_timestamp("09:00"), 1, 0, 1),
        ],
    )


def test_quota_statuses_are_emitted_only_when_final(deliver, set_conf):
    set_conf(ROCKSDB_STATE_CONF)
    make_monitor = partial(QuotaMonitor, lateness=HOUR)
    monitor = deliver(
        make_monitor,
        [make_call(1, "02:00"), make_call(3, "02:15"), make_call(6, "03:05")],
    )
    assert collect_rows(monitor.result().select("call_id", "calls")) == [(1, 1)]

    call_behind_watermark = make_call(7, "01:59")
    monitor = deliver(
        make_monitor,
        [
            make_call(2, "02:10"),
            make_call(3, "02:15"),
            make_call(4, "02:15"),
            make_call(5, "02:14"),
            call_behind_watermark,
        ],
    )
    monitor.close()
    monitor.close()
    over_quota_rows = [(call_id, 5, dst_day_timestamp("02:15")) for call_id in (3, 4)]
    assert_same_rows(
        monitor.result().select("call_id", "calls", "retry_at"),
        [(1, 1, None), (2, 2, None), (5, 3, None), *over_quota_rows, (6, 1, None)],
    )


def test_backfill_is_idempotent_and_rejects_input_with_added_rows(spark, tmp_path):
    entry = {
        "work_date": at("2024-03-01"),
        "actual_hours": 1.0,
        "entered_at": at("2024-03-01"),
    }
    job = PeriodHoursFeed(spark, str(tmp_path), create_df(spark, "timesheets", []))
    for _ in range(2):
        job.backfill(create_df(spark, "time_entries", [entry] * 2), deliveries=1)
    with pytest.raises(ValueError, match="backfilled from other rows"):
        job.backfill(create_df(spark, "time_entries", [entry] * 4), deliveries=1)
    assert collect_rows(job.result().select("entries", "hours")) == [(2, 2.0)]
