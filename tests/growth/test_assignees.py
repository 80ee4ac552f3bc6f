"""Scalability tests for assignee suggestions."""

from __future__ import annotations

from loadline.models.assignees import suggest_assignees
from tests.support import assert_same_rows, at, create_df, count_exchange_rows

TASKS_SCHEMA = (
    "source_project string, task_key string, task_name string, plan_start timestamp_ntz"
)


def test_large_team_is_not_cross_joined_with_task_names(spark, as_on_a_cluster):
    people = [f"person {n:03}" for n in range(300)]
    start_dates = {"old": at("2023-12-01"), "new": at("2024-02-01")}
    tasks = [
        ("p", f"{label} {person}", f"Layout for {person}", start)
        for person in people
        for label, start in start_dates.items()
    ]
    assignments = create_df(
        spark, "task_assignments", [(f"old {p}", "p", p) for p in people]
    )
    result = suggest_assignees(
        create_df(spark, TASKS_SCHEMA, tasks), assignments, at("2024-01-01")
    )
    assert count_exchange_rows(result) < 50 * len(people)
    expected = [
        ("p", f"new {person}", rank, suggested)
        for person in people
        for rank, suggested in enumerate(
            list(dict.fromkeys([person, *people[:3]]))[:3], 1
        )
    ]
    assert_same_rows(result, expected)
