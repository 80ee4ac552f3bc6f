"""Tests for redundant reads in a live run. All URLs and responses are synthetic."""

from __future__ import annotations

import json

import pytest

from loadline import PlanSettings
from loadline.operators.joins import union_all
from loadline.plans import live, pipeline, publishing
from loadline.sinks.destination import FILE_FORMATS, Destination
from loadline.sources import fetch
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    count_exchange_rows,
    make_response,
    scanned_rows,
)
from tests.test_fetch import URL_TEMPLATES, REQUESTS_SCHEMA

SETTINGS = PlanSettings(at("2024-03-10"))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_fetch_batch_scans_and_joins_only_its_own_requests(
    spark, tmp_path, monkeypatch
):
    keys = [None, "0", *map(str, range(38))]
    requests = create_df(spark, REQUESTS_SCHEMA, [("timesheet", key) for key in keys])
    batches = []
    monkeypatch.setattr(fetch, "fetch", lambda batch, *_: batches.append(batch))
    service = fetch.ServiceConfig(
        URL_TEMPLATES, lambda request: (200, "OK", ""), lanes=1
    )
    fetch.fetch_in_batches(requests, service, str(tmp_path), requests_per_lane=10)
    assert_same_rows(union_all(batches), requests)
    assert sum(map(scanned_rows, batches)) == len(keys)
    details = spark.range(38).selectExpr("string(id) AS request_key", "id")
    assert (
        sum(
            count_exchange_rows(batch.join(details, "request_key", "left"))
            for batch in batches
        )
        <= 40 + 38
    )


def test_valid_responses_and_outcomes_are_scanned_separately(spark):
    rows = [
        *[make_response(1, "task", "twice", [{}])] * 2,
        make_response(2, "task", None, []),
        make_response(3, "task", "empty", None),
    ]
    result = pipeline.settle(create_df(spark, "api_responses", rows), "task")
    assert_same_rows(result.answers.select("response_id"), [(1,), (2,)])
    assert_same_rows(result.judged.select("response_id"), [(1,), (2,), (3,)])
    assert (scanned_rows(result.answers), scanned_rows(result.judged)) == (2, 3)


def test_each_unusable_response_is_reported_once(spark, tmp_path):
    invalid_bodies = {
        "none": None,
        "empty": "",
        "cut": '{"data":',
        "object": '{"data":{"timesheet":{}}}',
    }

    def fake_transport(request):
        endpoint = request["endpoint"]
        key = request["request_key"]
        if key == "slow":
            raise TimeoutError
        employees = [
            {"employeeKey": employee_key}
            for employee_key in (*invalid_bodies, "slow", "ana", "ana", None)
        ]
        body = json.dumps(
            {"data": {endpoint: employees if endpoint == "employee" else []}}
        )
        return 200, "OK", invalid_bodies.get(key, body)

    service = fetch.ServiceConfig(URL_TEMPLATES, fake_transport, 0)
    destination = Destination(spark, str(tmp_path))
    pages = create_df(
        spark,
        REQUESTS_SCHEMA,
        [("employee", "1"), ("report", "cut"), ("report", "cut")],
    )
    run = live.refresh_and_publish(service, pages, destination, SETTINGS)
    columns = ("endpoint", "request_key", "status", "outcome")
    unusable_rows = [
        *(
            ("timesheet", key, 200, "malformed_json")
            for key in ("none", "empty", "cut")
        ),
        ("timesheet", "object", 200, "wrong_shape"),
        ("timesheet", "slow", None, "http_error"),
        ("report", "cut", 200, "malformed_json"),
    ]
    valid_rows = [("employee", "1", 200, "good"), ("timesheet", "ana", 200, "good")]
    assert_same_rows(run.published.unusable_responses.select(*columns), unusable_rows)
    assert_same_rows(run.requests().select(*columns), valid_rows + unusable_rows)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_watch_list_is_computed_from_plan_once(
    spark, tmp_path, monkeypatch, file_format
):
    original_replace = Destination.replace
    input_files = []

    def spy_replace(destination, name, df, period=None):
        if name == publishing.WATCH_LIST_TABLE:
            input_files.append(df.inputFiles()[0])
        return original_replace(destination, name, df, period)

    monkeypatch.setattr(Destination, "replace", spy_replace)
    project_numbers = ["p", "", ' "a,\nb" ']
    rows = [(number, at("2024-05-01")) for number in project_numbers * 2] + [
        ("undated", None)
    ]
    plan = create_df(spark, "project_number string, plan_start timestamp_ntz", rows)
    published = publishing.publish(
        plan, Destination(spark, str(tmp_path), file_format), SETTINGS
    )
    assert_same_rows(published[publishing.WATCH_LIST_TABLE], zip(project_numbers))
    variables = publishing.build_outputs(plan, SETTINGS)[publishing.VARIABLES_TABLE]
    assert_same_rows(published[publishing.VARIABLES_TABLE], variables)
    assert (
        sum(f"/snapshots/{publishing.PLAN_TABLE}/" in file for file in input_files) == 1
    )
