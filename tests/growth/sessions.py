"""Test data with one time entry per user per day, for a single client or a new client each day."""

from __future__ import annotations

from datetime import datetime, timedelta

from loadline.effort.estimates import DAY_KEYS

PEOPLE, DAYS = 5, 200
TIMESHEETS = [(f"sheet {n}", f"key {n}", f"person {n}") for n in range(PEOPLE)]
ENTRIES = [
    {
        **dict.fromkeys(DAY_KEYS, "x"),
        **dict.fromkeys(
            ("work_date", "entered_at"), datetime(2022, 1, 1) + timedelta(day)
        ),
        "timesheet_key": timesheet_key,
        "client_name": f"client {day}",
        "actual_hours": 2.0,
    }
    for timesheet_key, *_ in TIMESHEETS
    for day in range(DAYS)
]
SINGLE_CLIENT_ENTRIES = [{**entry, "client_name": "x"} for entry in ENTRIES]
