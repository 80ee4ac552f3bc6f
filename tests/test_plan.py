"""Test estimates and plans against hand-computed results, using table and API response inputs."""

from __future__ import annotations

from datetime import date

import pytest

from loadline import PlanSettings
from loadline.effort import jobs as effort
from loadline.plans import jobs, pipeline, publishing
from loadline.sinks.destination import Destination
from loadline.sources import wire
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    make_response,
    collect_rows,
    write_tables,
)

# Timesheet key, work date, task name, client, campaign and hours.
SESSIONS = [
    ("sheet1", "2024-01-02", "Design", "Acme", "C", 1.0),
    ("sheet1", "2024-01-02", "Design", "Acme", "C", 2.0),
    ("sheet1", "2024-01-03", "Design", "Acme", "C", 5.0),
    ("sheet1", "2024-01-04", "Design", "Bolt", "", 10.0),
    ("sheet1", "2024-01-05", "Design", "Acme", None, 99.0),
    ("sheet9", "2024-01-02", "Design", "Acme", "C", 8.0),
    ("sheet2", "2024-01-02", "Copy", "Acme", "C", None),
    ("sheet2", "2024-01-03", "Copy", "Acme", "C", 3.0),
]
TIMESHEET_OWNERS = [("sheet1", "ana"), ("sheet1", "ana"), ("sheet2", "ben")]
REPORT = [
    ("1005", "2024-01-01"),
    ("2010", "2023-12-01"),
    ("3000", "2024-02-01"),
    ("1005.0", "2024-01-02"),
    ("4000", "2023-03-11"),
    ("5000", None),
    ("6000", "2024-02-01"),
]
# Task key, project number, task name, planned start, assignees and completion date.
TASKS = [
    (
        "task1",
        "1005.0",
        "Design",
        "2024-03-18T23:30:00-05:00",
        ["ana", "ben"],
        "2024-03-08",
    ),
    ("task2", "1005.0", "Copy", "2024-03-31 23:59:59", [], None),
    ("task3", "2010", "Client review", "2024-03-20", [], None),
    ("task4", "2010", "Copy", "2024-03-30", ["ben"], None),
    ("task5", "4000", "Design", "2024-04-20", [], None),
    ("task6", "6000", "Ask the }lient", "2024-04-20", [], None),
    ("task7", "2010", "CLIENT", "TBD", [], None),
]
PLAN = [
    ("1005", "task1", "Design", "ana", 7.0),
    ("1005", "task1", "Design", "ben", None),
    ("1005", "task2", "Copy", None, None),
    ("2010", "task4", "Copy", "ben", 1.5),
    ("2010", "task7", "CLIENT", None, None),
    ("3000", None, None, None, None),
]


def make_time_entries():
    columns = "timesheet_key work_date task_name client_name campaign_name actual_hours".split()
    return [
        {f.column: "x" for f in wire.ENTRY_FIELDS} | dict(zip(columns, row))
        for row in SESSIONS
    ]


def select_core_columns(plan_df):
    return plan_df.select(
        "project_number", "task_key", "task_name", "user_name", "estimate"
    )


@pytest.fixture(scope="module")
def firm(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("firm"),
        timesheets=[
            (timesheet_key, name, name) for timesheet_key, name in TIMESHEET_OWNERS
        ],
        time_entries=[
            entry | dict.fromkeys(["work_date", "entered_at"], at(entry["work_date"]))
            for entry in make_time_entries()
        ],
        project_report=[(position, *line) for position, line in enumerate(REPORT)],
        project_tasks=[
            (key, p[:4], p, name, None, start) for key, p, name, start, _, _ in TASKS
        ],
        task_completions=[
            (key, p[:4], completed_at)
            for key, p, *_, completed_at in TASKS
            if completed_at
        ],
        task_assignments=[
            (key, p[:4], user) for key, p, *_, users, _ in TASKS for user in users
        ],
        plan_runs=[
            (3, at("2024-01-03")),
            (2, at("2024-03-10")),
            (1, at("2030-01-01"), at("2024-01-15 09:00:00.5"), at("2024-01-20")),
        ],
    )


@pytest.fixture(scope="module")
def landed(spark):
    timesheets = [
        {"TimeSheetKey": timesheet_key, "UserName": name}
        for timesheet_key, name in TIMESHEET_OWNERS
    ]
    timesheets[0]["TimeEntries"] = [
        {f.wire_name: e[f.column] for f in wire.ENTRY_FIELDS}
        for e in make_time_entries()
    ]
    report_lines = [
        {"project_Number": p, "first_Task_Start_Date": start} for p, start in REPORT
    ]
    bodies = {
        ("employee", "page"): [
            {"employeeKey": "listed"},
            {"employeeKey": "never fetched"},
        ],
        ("timesheet", "listed"): timesheets,
        ("timesheet", "no longer listed"): timesheets[:1],
        ("timesheet", "broken"): "<html>",
        ("report", "page"): report_lines,
    }
    for key, project, name, start, users, completed_at in TASKS:
        task = {
            "taskKey": key,
            "projectNumber": project,
            "taskName": name,
            "planStart": start,
        }
        task |= {
            "taskUser": [{"taskKey": key, "userName": user} for user in users],
            "rush": True,
        }
        bodies.setdefault(("tasks", project[:4]), []).append(task)
        bodies.setdefault(("task", project[:4]), []).append(
            {"taskKey": key, "actComplete": completed_at}
        )
    rows = [
        make_response(n, *request, body)
        for n, (request, body) in enumerate(bodies.items())
    ]
    return create_df(spark, "api_responses", rows)


def test_estimate_is_mean_of_per_client_average_daily_hours(spark, firm):
    assert_same_rows(
        effort.client_estimates(spark, firm),
        [
            ("ana", "Design", "Acme", 4.0, 2),
            ("ana", "Design", "Bolt", 10.0, 1),
            ("ben", "Copy", "Acme", 1.5, 2),
        ],
    )
    estimates_df = effort.user_task_estimates(spark, firm)
    assert_same_rows(estimates_df, [("ana", "Design", 7.0, 2), ("ben", "Copy", 1.5, 1)])


def test_as_of_estimates_use_only_entries_saved_strictly_before_run(spark, firm):
    estimates_df = effort.estimates_as_of_runs(spark, firm).filter("run_id = 3")
    assert_same_rows(
        estimates_df, [(3, "ana", "Design", 3.0, 1), (3, "ben", "Copy", 0.0, 1)]
    )


def test_builds_capacity_plan_watch_list_and_unstaffed_projects(spark, firm):
    assert_same_rows(select_core_columns(jobs.capacity_plan(spark, firm)), PLAN)
    assert collect_rows(jobs.watch_list(spark, firm)) == [("1005",)]
    assert collect_rows(jobs.unstaffed_projects(spark, firm)) == [
        ("1005", 1, at("2024-03-31 23:59:59"))
    ]


def test_longer_lookback_includes_project_on_default_cutoff(spark, firm):
    recent_projects = [("1005", 0), ("2010", 1), ("3000", 2), ("6000", 6)]
    assert_same_rows(jobs.recent_projects(spark, firm), recent_projects)
    settings = PlanSettings(at("2024-03-10"), lookback_days=366)
    assert_same_rows(
        jobs.recent_projects(spark, firm, settings), [*recent_projects, ("4000", 4)]
    )


def test_project_limit_keeps_remaining_projects_with_null_task_columns(
    spark, firm, tmp_path
):
    plan_df = jobs.first_projects_plan(
        spark, firm, output=str(tmp_path), project_limit=1
    )
    placeholder_rows = [
        (project, None, None, None, None) for project in ("2010", "3000", "6000")
    ]
    assert_same_rows(select_core_columns(plan_df), [*PLAN[:3], *placeholder_rows])


def test_publish_overwrites_plan_and_preserves_other_outputs(spark, firm, tmp_path):
    destination = Destination(spark, str(tmp_path), "csv")
    for name in ("notes", publishing.PLAN_TABLE):
        destination.replace(name, create_df(spark, "note string", [("earlier",)]))
    assert_same_rows(
        select_core_columns(jobs.publish_current(spark, firm, output=str(tmp_path))),
        PLAN,
    )
    assert collect_rows(destination.read(publishing.WATCH_LIST_TABLE)) == [("1005",)]
    assert collect_rows(destination.read("notes")) == [("earlier",)]


def test_later_run_with_empty_plan_overwrites_period_snapshot(spark, firm, tmp_path):
    assert_same_rows(
        jobs.publish_snapshots(spark, firm, output=str(tmp_path)),
        [
            (date(2024, 1, 15), "Late January 2024", 1, 0, 0, 0.0),
            (date(2024, 3, 15), "Late March 2024", 2, 6, 1, 8.5),
        ],
    )


def test_period_variables_are_truncated_to_seconds(spark, firm):
    assert_same_rows(
        jobs.period_variables(spark, firm).filter("run_id = 1").drop("run_id"),
        [
            ("Start", "2024-01-15 09:00:00"),
            ("End", "2024-01-20 00:00:00"),
            ("Period Hours", None),
        ],
    )


def test_pipeline_recovers_from_interruption_and_reports_skipped_inputs(
    spark, landed, tmp_path, monkeypatch
):
    destination = Destination(spark, str(tmp_path), "csv")
    settings = PlanSettings(at("2024-03-10"), period_hours=80)
    original_replace = Destination.replace

    def fail_on_watch_list(self, name, df, period=None):
        if name == publishing.WATCH_LIST_TABLE:
            raise InterruptedError
        return original_replace(self, name, df, period)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Destination, "replace", fail_on_watch_list)
        pipeline.run(landed, destination, settings, project_limit=1)
    assert (
        destination.read(publishing.PLAN_TABLE).filter("task_key IS NOT NULL").count()
        == 3
    )

    run = pipeline.run(landed, destination, settings)
    assert_same_rows(select_core_columns(run.plan), PLAN)
    assert_same_rows(
        destination.read(publishing.PLAN_TABLE, settings.period, run.plan.schema),
        run.plan,
    )
    assert run.plan.filter("""to_json(other_fields) = '{"rush":"true"}'""").count() == 5
    assert collect_rows(run.watch_list) == [("1005",)]
    assert ("Period Hours", "80") in collect_rows(run.variables.drop("run_id"))
    assert collect_rows(run.unusable_responses.select("request_key")) == [("broken",)]
    assert collect_rows(run.employees_without_timesheets.select("employee_key")) == [
        ("never fetched",)
    ]
    reject_counts_df = run.timesheet_rejects.groupBy("reject_reason").count()
    assert_same_rows(reject_counts_df, [("malformed_json", 1), ("no_entries", 2)])
    expected_counts = {
        "employees": 2,
        "named_entries": 8,
        "task_hours": 5,
        "estimates": 3,
        "projects": 4,
    }
    assert_same_rows(run.stage_counts, expected_counts.items())
