"""Test API response decoding. All bodies are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import json

from loadline.sources import census, records, responses, wire
from tests.support import assert_same_rows, at, create_df, make_response, collect_rows


def create_responses_df(spark, *rows):
    return create_df(spark, "api_responses", rows)


def get_current_records(spark, endpoint, body):
    return responses.decode_latest(
        create_responses_df(spark, make_response(1, endpoint, "key", body)), endpoint
    )


def test_classifies_response_outcomes(spark):
    valid_body = '{"data":{"task":[{"taskKey":"a"}]}}'
    cases = {
        valid_body: ("good", 1),
        f" \n{valid_body}\r\n": ("good", 1),
        '{"d\\u0061ta": {"other": 1, "task": []}, "more": [1]}': ("good", 0),
        '{"data":{"task":[1, null, "x", [], {"a": 1, "a": 2}]}}': ("good", 5),
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "<html>",
                valid_body[:-1],
                *(valid_body + x for x in ("}", " x", f",{valid_body}", "]")),
            ],
            ("malformed_json", None),
        ),
        **dict.fromkeys(
            [
                valid_body.replace('"', "'"),
                valid_body.replace('"a"', "NaN"),
                valid_body.replace('"a"', "012"),
            ],
            ("malformed_json", None),
        ),
        **dict.fromkeys(
            [
                valid_body + ',{"end_of_the_body":true}',
                valid_body + ',{"end_of_the_body":true}]',
            ],
            ("malformed_json", None),
        ),
        **dict.fromkeys(
            [
                "null",
                "5",
                "{}",
                f"[{valid_body}]",
                '{"data":[]}',
                valid_body.replace("task", "Task", 1),
            ],
            ("wrong_shape", None),
        ),
        **dict.fromkeys(
            ['{"data":{"task":{}}}', '{"data":{"task":"[]"}}', '{"data":{"tasks":[]}}'],
            ("wrong_shape", None),
        ),
    }
    rows = [make_response(n, "task", str(n), body) for n, body in enumerate(cases)]
    rows += [make_response(-1, "task", "a", valid_body, status=502)]
    rows += [make_response(-2, "task", "b", None, status=None)]
    rows += [make_response(-3, "odd ['name'].x", "c", [1, 2])]
    expected = [
        (n, *outcome_and_count) for n, outcome_and_count in enumerate(cases.values())
    ]
    expected += [(-1, "http_error", None), (-2, "http_error", None), (-3, "good", 2)]
    scanned_df = responses.scan(create_responses_df(spark, *rows))
    assert_same_rows(
        scanned_df.select("response_id", "outcome", "record_count"), expected
    )
    decoded_df = responses.decode(create_responses_df(spark, *rows), "task")
    assert_same_rows(
        decoded_df.select("response_id", "outcome", "record_count"), expected[:-1]
    )


def test_deduplicates_to_latest_valid_response(spark):
    responses_df = create_responses_df(
        spark,
        make_response(9, "task", "p", [{"taskKey": "older"}], "2024-03-01"),
        make_response(2, "task", "p", [{"taskKey": "lower id"}], "2024-03-02"),
        make_response(3, "task", "p", [{"taskKey": "current"}], "2024-03-02"),
        make_response(3, "task", "p", [{"taskKey": "current"}], "2024-03-02"),
        make_response(4, "task", "p", "{", "2024-03-03"),
        make_response(5, "task", "p", [], "2024-03-04", status=429),
    )
    completions_df = records.task_completions(
        responses.decode_latest(responses_df, "task")
    )
    assert collect_rows(completions_df) == [("p", "current", None)]
    assert collect_rows(
        responses.scan(responses_df).filter("is_current").select("response_id")
    ) == [(3,)]


def test_numbers_in_string_fields_keep_original_formatting(spark):
    number_literals = ["20060009.0", "20000318.50", "1e3", "-0", "2.0E+7", "1" * 45]
    numeric_records = ",".join(
        f'{{"employeeKey"\n :\t{number}}}' for number in number_literals
    )
    string_record = json.dumps({"employeeKey": 'says "employeeKey": 1.50'})
    body = f'{{"data":{{"employee":[{numeric_records},{string_record}]}}}}'
    keys_df = records.employees(get_current_records(spark, "employee", body)).select(
        "position", "employee_key"
    )
    assert_same_rows(keys_df, enumerate([*number_literals, 'says "employeeKey": 1.50']))


def test_json_whitespace_is_ignored(spark):
    paddings = ["", " ", "  ", " " * 17, " \n" * 50]
    bodies = [
        f'{{"data":{{"report":[{{"{name}"{padding}:{padding}{value}}}]}}}}'
        for padding in paddings
        for name in ("project_Number", r"project\u005fNumber")
        for value in ("20060009.0", "true")
    ]
    responses_df = create_responses_df(
        spark,
        *(make_response(n, "report", str(n), body) for n, body in enumerate(bodies)),
    )
    lines_df = records.extract_report_lines(
        responses.decode_latest(responses_df, "report")
    )
    assert_same_rows(lines_df.select("project_number"), [("20060009",), (None,)] * 10)


def test_unicode_escapes_in_field_names_are_decoded(spark):
    task_json = r'{"p\u0065rcComp":5,"task\u004Bey":1.50,"taskNam\u0065": true, "priority": "\\u0041"}'
    tasks_df = records.project_tasks(
        get_current_records(spark, "tasks", f'{{"data": {{"tasks": [{task_json}]}}}}')
    )
    result = tasks_df.select("perc_comp", "task_key", "task_name", "priority")
    assert collect_rows(result) == [(5.0, "1.50", None, r"\u0041")]


def test_type_mismatch_yields_null_without_affecting_other_values(spark):
    entries = [
        {"taskName": True, "actualHours": "2"},
        {"taskName": {"a": 1}, "actualHours": [1]},
        {"taskName": ["x"], "actualHours": False, "TASKNAME": "other case"},
        7,
        None,
        '{"taskName": "only text"}',
        {"taskName": "true", "actualHours": 2},
        {"taskName": "", "actualHours": -0.25},
    ]
    timesheets = [3, {"TimeEntries": {"taskName": "no list"}}, {"TimeEntries": entries}]
    decoded_df = get_current_records(spark, "timesheet", timesheets)
    assert_same_rows(
        records.time_entries(decoded_df).select("task_name", "actual_hours"),
        [*[(None, None)] * 6, ("true", 2.0), ("", -0.25)],
    )
    counts_df = records.timesheets(decoded_df).select("position", "entry_count")
    assert_same_rows(counts_df, [(0, 0), (1, 0), (2, 8)])


def test_null_element_in_valid_array_becomes_empty_record(spark):
    decoded_df = get_current_records(
        spark, "timesheet", [None, {"TimeEntries": [None, {"taskName": "Copy"}]}]
    )
    assert_same_rows(
        records.time_entries(decoded_df).select("task_name"), [(None,), ("Copy",)]
    )
    assert_same_rows(records.timesheets(decoded_df).select("entry_count"), [(0,), (2,)])


def test_fields_outside_the_schema_are_preserved(spark):
    tasks = [
        {"priority": "high", "percComp": 40, "labels": ["a", 1], "rush": {"by": 2}},
        {},
    ]
    responses_df = create_responses_df(spark, make_response(1, "tasks", "key", tasks))
    tasks_df = records.project_tasks(
        responses.decode_latest(responses_df, "tasks", beyond=wire.TASK_FIELDS)
    )
    assert_same_rows(
        tasks_df.select(*records.EXTRA_TASK_COLUMNS),
        [("high", 40.0, ["a", "1"], [("rush", '{"by":2}')]), (None, None, None, None)],
    )


def test_report_lines_are_numbered_across_pages(spark, as_on_a_cluster):
    pages = {
        "page-10": ["b", "c.0"],
        "Page-9": ["a"],
        "page-11": [],
        "page-9": [None, "e"],
    }
    rows = [
        make_response(
            n, "report", page, [{"project_Number": number} for number in numbers]
        )
        for n, (page, numbers) in enumerate(pages.items())
    ]
    report_df = records.project_report(
        responses.decode_latest(create_responses_df(spark, *rows), "report")
    )
    assert_same_rows(
        report_df.drop("first_task_start"), enumerate(["a", "b", "c", None, "e"])
    )


def test_rejects_include_reason_and_exclude_valid_timesheets(spark):
    timesheets = [
        {"TimeSheetKey": "bare"},
        {"TimeEntries": [{}]},
        {"TimeSheetKey": "x", "TimeEntries": []},
    ]
    responses_df = create_responses_df(
        spark,
        make_response(1, "timesheet", "former", "{}", status=400),
        make_response(2, "timesheet", "ana", "<html>"),
        make_response(3, "timesheet", "ana", '{"error": 1}'),
        make_response(4, "timesheet", "ana", []),
        *[make_response(5, "timesheet", "ana", timesheets)] * 2,
    )
    assert_same_rows(
        records.timesheet_rejects(
            records.with_empty_sheets(responses.decode(responses_df, "timesheet"))
        ),
        [
            (1, None, "former", None, 400, "http_error"),
            (2, None, "ana", None, 200, "malformed_json"),
            (3, None, "ana", None, 200, "no_timesheets"),
            (4, None, "ana", None, 200, "no_timesheets"),
            (5, 0, "ana", "bare", 200, "no_entries"),
            (5, 2, "ana", "x", 200, "no_entries"),
        ],
    )


def test_profile_fields_reports_all_json_types_and_deduplicates_responses(spark):
    first_records = [
        {"a": 1.5, "A": True, "list": [{"k": None}, {"k": {"deep": 1}}, 3]},
        {"a": 2},
        "x",
    ]
    responses_df = create_responses_df(
        spark,
        *[make_response(1, "task", "p", first_records, "2024-03-01")] * 3,
        make_response(
            2, "task", "p", [{"a": 1e300, "taskKey": 5}, {"a": "1"}], "2024-03-05"
        ),
        make_response(3, "task", "p", [{"never": 1}], status=502),
    )
    first_ts = at("2024-03-01")
    last_ts = at("2024-03-05")
    assert_same_rows(
        census.profile_fields(responses_df).drop("endpoint"),
        [
            ("a", "number", 3, 2, first_ts, last_ts),
            ("a", "string", 1, 1, last_ts, last_ts),
            ("taskKey", "number", 1, 1, last_ts, last_ts),
            ("A", "boolean", 1, 1, first_ts, first_ts),
            ("list", "array", 1, 1, first_ts, first_ts),
            ("list.k", "null", 1, 1, first_ts, first_ts),
            ("list.k", "object", 1, 1, first_ts, first_ts),
        ],
    )
