"""Offline tests for API fetching. All URLs, tokens and responses are synthetic."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
from datetime import date, timedelta

import pytest

from loadline import Period, PlanSettings
from loadline.plans import live
from loadline.sinks.destination import Destination
from loadline.sources import fetch
from tests.support import assert_same_rows, at, create_df, make_response, collect_rows

REQUESTS_SCHEMA = "endpoint string, request_key string"
URL_TEMPLATES = {
    endpoint: f"https://service.invalid/{endpoint}?key={{key}}"
    for endpoint in ("employee", "report", "timesheet", "tasks", "task")
}


def test_fetch_records_failed_request_and_continues(spark, tmp_path):
    def transport(request):
        if request["request_key"] == "slow":
            raise TimeoutError("no answer")
        return 200, "OK", request["address"]

    requests_df = create_df(
        spark, REQUESTS_SCHEMA, [("timesheet", "slow"), ("timesheet", "a b&c/é+")]
    )
    responses_df = fetch.fetch(
        requests_df, fetch.ServiceConfig(URL_TEMPLATES, transport, 0), str(tmp_path)
    )
    assert_same_rows(
        responses_df.selectExpr("status", "reason", "body", "elapsed_ms >= 0"),
        [
            (None, "TimeoutError: no answer", None, True),
            (
                200,
                "OK",
                "https://service.invalid/timesheet?key=a%20b%26c%2F%C3%A9%2B",
                True,
            ),
        ],
    )


def test_fetch_pauses_after_each_project(spark, tmp_path):
    requests_df = create_df(
        spark, REQUESTS_SCHEMA, [(e, p) for e in fetch.PROJECT_ENDPOINTS for p in "ab"]
    )
    service = fetch.ServiceConfig(
        URL_TEMPLATES, lambda request: (200, "OK", ""), pause_seconds=0.4, lanes=1
    )
    responses_df = fetch.fetch(requests_df, service, str(tmp_path)).select(
        "fetched_at", "request_key"
    )
    timestamps, projects = zip(*sorted(collect_rows(responses_df)))
    assert projects == ("a", "a", "b", "b")
    assert timestamps[2] - timestamps[1] >= timedelta(seconds=0.4)


def test_parallel_fetch_respects_rate_limit(spark, tmp_path):
    requests_df = create_df(
        spark, REQUESTS_SCHEMA, [("tasks", str(project)) for project in range(16)]
    )
    service = fetch.ServiceConfig(
        URL_TEMPLATES, lambda request: (200, "OK", ""), pause_seconds=0.1, lanes=4
    )
    timestamps = [
        row.fetched_at
        for row in fetch.fetch(requests_df, service, str(tmp_path)).collect()
    ]
    assert max(timestamps) - min(timestamps) >= timedelta(seconds=0.1 * (16 - 4))


def test_fetch_raises_on_missing_url_template(spark, tmp_path):
    service = fetch.ServiceConfig(URL_TEMPLATES, lambda request: (200, "OK", ""), 0)
    with pytest.raises(Exception, match="no address template for endpoint invoices"):
        fetch.fetch(
            create_df(spark, REQUESTS_SCHEMA, [("invoices", "a")]),
            service,
            str(tmp_path),
        )


def test_http_transport_sends_headers_and_returns_error_responses(monkeypatch):
    def raise_http_error(request, timeout):
        body = io.BytesIO(f"é {request.get_header('Token')}".encode())
        raise urllib.error.HTTPError(request.full_url, 400, "Bad Request", {}, body)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    transport = fetch.http_transport({"Token": "not-a-real-token"})
    response = transport({"address": "https://service.invalid/"})
    assert response == (400, "Bad Request", "é not-a-real-token")


def test_completed_batches_persist_after_interruption(spark, tmp_path, monkeypatch):
    requests_df = create_df(
        spark, REQUESTS_SCHEMA, [("timesheet", str(n)) for n in range(12)]
    )
    service = fetch.ServiceConfig(
        URL_TEMPLATES, lambda request: (400, "Bad Request", ""), 0, lanes=2
    )
    original_fetch = fetch.fetch

    def interrupt_after_first_batch(*args):
        original_fetch(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fetch, "fetch", interrupt_after_first_batch)
        fetch.fetch_in_batches(requests_df, service, str(tmp_path), requests_per_lane=2)
    pending_df = fetch.get_pending_requests(
        requests_df, fetch.read_landed(spark, str(tmp_path)), at("2024-01-01")
    )
    assert 0 < pending_df.count() < 12
    responses_df = fetch.fetch_in_batches(
        pending_df, service, str(tmp_path), requests_per_lane=2
    )
    assert_same_rows(responses_df.select("endpoint", "request_key"), requests_df)


@pytest.mark.parametrize("pause_seconds, expected_waves", [(0, 8), (2.8, 20)])
def test_batch_count_is_capped_unless_rate_limited(
    spark, tmp_path, monkeypatch, pause_seconds, expected_waves
):
    requests_df = create_df(
        spark, REQUESTS_SCHEMA, [("timesheet", str(n)) for n in range(40)]
    )
    batches = []
    monkeypatch.setattr(
        fetch, "fetch", lambda batch_df, *_: batches.append(collect_rows(batch_df))
    )
    service = fetch.ServiceConfig(
        URL_TEMPLATES, lambda request: (200, "OK", ""), pause_seconds, lanes=1
    )
    fetch.fetch_in_batches(requests_df, service, str(tmp_path), requests_per_lane=2)
    assert len(batches) == expected_waves
    assert_same_rows([request for batch in batches for request in batch], requests_df)


def test_get_pending_requests_excludes_completed_requests(spark):
    keys = ["done", "former", "untried", "stale", "timed out"]
    requests_df = create_df(
        spark, REQUESTS_SCHEMA, [("timesheet", key) for key in keys]
    )
    responses = [
        make_response(1, "timesheet", "done", [], "2024-03-09"),
        make_response(2, "timesheet", "done", None, "2024-03-09 01:00", status=502),
        make_response(3, "timesheet", "former", "{}", "2024-03-09", status=400),
        make_response(4, "timesheet", "stale", [], "2024-03-08 23:59:59"),
        *[make_response(5, "timesheet", "stale", "<html>", "2024-03-09")] * 2,
        make_response(6, "timesheet", "timed out", None, "2024-03-09", status=429),
        make_response(7, "timesheet", "timed out", None, "2024-03-09", status=None),
    ]
    started_at = at("2024-03-09")
    pending_df = fetch.get_pending_requests(
        requests_df, create_df(spark, "api_responses", responses), started_at
    )
    assert_same_rows(
        pending_df.drop("endpoint"),
        [
            ("untried", 0, None, False),
            ("stale", 1, 200, True),
            ("timed out", 2, None, False),
        ],
    )


def test_resumed_refresh_retries_only_failed_requests(spark, tmp_path):
    records_by_endpoint = {
        "employee": [{"employeeKey": "ana"}, {"employeeKey": "ana"}, {}],
        "report": [
            {"project_Number": 7.0, "first_Task_Start_Date": "2024-01-01"},
            {"project_Number": "old", "first_Task_Start_Date": "2020-01-01"},
        ],
    }

    def refresh(failing):
        def transport(request):
            endpoint = request["endpoint"]
            body = json.dumps(
                {"data": {endpoint: records_by_endpoint.get(endpoint, [])}}
            )
            return 502 if endpoint == failing else 200, "", body

        service = fetch.ServiceConfig(URL_TEMPLATES, transport, 0)
        pages_df = create_df(
            spark, REQUESTS_SCHEMA, [("employee", "1"), ("report", "1")]
        )
        settings = PlanSettings(at("2024-03-10"))
        return live.refresh(
            service, pages_df, str(tmp_path), settings, at("2024-03-09")
        )

    refresh(failing="task")
    detail_responses_df = refresh(failing=None).filter(
        "endpoint NOT IN ('employee', 'report')"
    )
    assert_same_rows(
        detail_responses_df.select("endpoint", "request_key", "status"),
        [
            ("timesheet", "ana", 200),
            ("tasks", "7", 200),
            ("task", "7", 502),
            ("task", "7", 200),
        ],
    )


def test_refresh_requires_pages_for_both_list_endpoints(spark, tmp_path):
    service = fetch.ServiceConfig(URL_TEMPLATES, lambda request: (200, "OK", ""), 0)
    pages_df = create_df(spark, REQUESTS_SCHEMA, [("employee", "1")])
    with pytest.raises(ValueError, match="every page"):
        live.refresh_and_publish(service, pages_df, Destination(spark, str(tmp_path)))


def test_live_runs_fetch_all_pages_log_calls_and_plan_for_today(spark, tmp_path):
    today = date.today()

    def transport(request):
        endpoint = request["endpoint"]
        key = request["request_key"]
        task = {
            "projectNumber": key,
            "role": "of task",
            "taskUser": [{"role": "of assignee"}],
        }
        records_by_endpoint = {
            "employee": [{"employeeKey": f"listed on {key}"}],
            "report": [
                {"project_Number": f"p{key}", "first_Task_Start_Date": str(today)}
            ],
            "tasks": [task],
        }
        return (
            502 if key == "p3" else 200,
            "",
            json.dumps({"data": {endpoint: records_by_endpoint.get(endpoint, [])}}),
        )

    service = fetch.ServiceConfig(URL_TEMPLATES, transport, 0)
    pages_df = create_df(
        spark,
        REQUESTS_SCHEMA,
        [*zip(["employee"] * 2, "12"), *zip(["report"] * 3, "123")],
    )
    live.refresh_and_publish(service, pages_df, Destination(spark, str(tmp_path)))
    run = live.refresh_and_publish(service, pages_df, Destination(spark, str(tmp_path)))

    requests = run.requests().collect()
    assert len(requests) == 13 and run.call_log.count() == 26
    quota_usage = [
        (row.calls, row.remaining, row.overloaded) for row in requests if row.calls
    ]
    assert sorted(quota_usage) == [(4, 1, False), (5, 0, True), (6, 0, True)]
    task_outcomes = [
        (r.request_key, r.outcome, r.plan_rows)
        for r in requests
        if r.endpoint == "tasks"
    ]
    assert sorted(task_outcomes) == [
        ("p1", "good", 1),
        ("p2", "good", 1),
        ("p3", "http_error", 0),
    ]
    roles_df = run.published.plan.select(
        "other_fields.role", "assignee_fields.role"
    ).distinct()
    assert_same_rows(roles_df, [("of task", "of assignee"), (None, None)])
    variables = dict(collect_rows(run.published.variables.drop("run_id")))
    assert variables["Start"] == str(Period.after(today).start)
