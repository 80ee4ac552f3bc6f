"""Scalability tests for computing each person's available hours."""

from __future__ import annotations

from datetime import date

from loadline.staffing.jobs import person_capacity
from tests.support import count_exchange_rows, collect_rows, write_tables


def test_calendar_workdays_are_not_shuffled(spark, tmp_path, as_on_a_cluster):
    employee_keys = [f"e{n}" for n in range(30)]
    start_date = date(2023, 5, 1)
    data_dir = write_tables(
        tmp_path,
        employees=[(key, key) for key in employee_keys],
        work_terms=[
            (n, key, start_date, [7.7] * 5) for n, key in enumerate(employee_keys)
        ],
        absences=[
            (n, key, "leave", start_date, date(2023, 5, 14))
            for n, key in enumerate(employee_keys)
        ],
    )
    result = person_capacity(spark, data_dir)
    assert count_exchange_rows(result) < 3 * 72 * len(employee_keys)
    absence_periods = result.filter("absent_hours > 0").select(
        "period_start", "available_hours"
    )
    assert collect_rows(absence_periods) == [(start_date, 0.0)] * len(employee_keys)
