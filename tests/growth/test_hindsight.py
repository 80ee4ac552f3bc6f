"""Scalability tests for replaying planning runs."""

from __future__ import annotations

from datetime import datetime

from loadline.staffing.jobs import plan_vs_actual
from tests.support import assert_same_rows, count_exchange_rows, write_tables


def test_booking_is_replicated_only_to_applicable_runs(
    spark, tmp_path, as_on_a_cluster
):
    task_keys = [f"t{n}" for n in range(200)]
    # Neither of a task's records overlaps the second half of March, but its booking spans it.
    dates = ("2023-03-02", "2023-04-04")
    data_dir = write_tables(
        tmp_path,
        plan_runs=[(month, datetime(2023, month, 10)) for month in range(1, 13)],
        project_report=[(0, "p", "2023-03-01")],
        project_tasks=[
            (key, "p", "p", f"Copy {d}", None, d, d) for key in task_keys for d in dates
        ],
        task_assignments=[(key, "p", "ana") for key in task_keys],
    )
    result = plan_vs_actual(spark, data_dir)
    assert count_exchange_rows(result) < 16 * len(task_keys)
    assert_same_rows(result, [(3, "ana", 0.0, len(task_keys), 0.0, 0.0)])
