"""Synthetic tables sampled from a few edge-case values, so ties and boundary cases are common."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

from loadline.sources import wire
from tests.support import at, make_response, write_tables

# The two non-ASCII names sort in opposite orders by code point and by UTF-16 code unit.
PEOPLE = ["ana", "Ana", "ana ", "", "ben", "ａ", "🎬", None]
TASK_NAMES = [
    "Copy",
    "Copy",
    "copy",
    "Cpy",
    "",
    "CLIENT",
    "a client",
    "Layout",
    "ａ",
    "🎬",
    None,
]
PLANNED_TASK_NAMES = [*TASK_NAMES, "LAYUOT", " Cöpy", "Never logged"]
PROJECTS = ["1", "2", "01", "3.0", "", *"abcdefgh"]
PROJECT_NUMBERS = [*PROJECTS, "1.0", "3", "3.0.0", ".0", None]
TASK_KEYS = [*"tuvwxyz", "", None]
TIMESHEET_KEYS = [*"mnopqrs", "", None]
HOURS = [0.0, -1.5, 0.25, 2.0, 2.0, 4.0, 8.0, 80.0, None]
TIMES = """
    2021-12-31T23:59:59.999999 2023-03-11 2023-03-11T00:00:00.000001 2023-12-31T23:00:00 2024-01-01
    2024-02-29 2024-03-10 2024-03-10T02:30:00 2024-03-14T23:59:59 2024-03-15 2024-03-16 2024-03-18
    2024-03-31 2024-03-31T23:30:00 2024-04-01 2024-06-14T12:00:00 2024-06-15 2099-12-31
""".split()
DATE_TEXTS = [
    *TIMES,
    "2024-03-31T23:30:00-05:00",
    "2024-02-30",
    "3/20/2024",
    "TBD",
    "",
    None,
]
COMPLETION_DATE_TEXTS = [*DATE_TEXTS, *[None] * 40]


def write_edge_tables(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def sample_rows(count: int, *choices: list) -> list[tuple]:
        return [tuple(rng.choice(values) for values in choices) for _ in range(count)]

    times = [at(text) for text in TIMES]
    days = [date(2023, 12, 20) + timedelta(n) for n in range(150)]
    dates = [*(time.date() for time in times), None]
    weekly_schedules = [None, [], [4.0, None, float("nan"), -1.0], [6.0] * 5, [1.0] * 7]
    absence_hours = [*HOURS, float("nan")]
    return write_tables(
        data_dir,
        api_responses=_random_responses(rng),
        api_calls=_random_calls(rng),
        employees=sample_rows(
            9, TIMESHEET_KEYS, PEOPLE, ["Design", "", "🎬", "ａ", None]
        ),
        timesheets=sample_rows(
            18, TIMESHEET_KEYS, ["e1", "e2", ""], PEOPLE, [*days, None]
        ),
        time_entries=[
            _random_session(rng, [*times, None], [*HOURS, float("nan")])
            | {"entry_id": rng.randrange(600), "entered_at": rng.choice(times)}
            for _ in range(900)
        ],
        project_report=[
            (3 * n - 9, *row)
            for n, row in enumerate(sample_rows(22, PROJECT_NUMBERS, DATE_TEXTS))
        ],
        project_tasks=sample_rows(
            300,
            TASK_KEYS,
            PROJECTS,
            PROJECT_NUMBERS[1:],
            PLANNED_TASK_NAMES,
            *[DATE_TEXTS] * 3,
            PEOPLE,
        ),
        task_completions=sample_rows(90, TASK_KEYS, PROJECTS, COMPLETION_DATE_TEXTS),
        task_assignments=sample_rows(130, TASK_KEYS, PROJECTS, PEOPLE),
        plan_runs=[
            (-n, *run)
            for n, run in enumerate(sample_rows(6, times, *[times + [None] * 9] * 2))
        ],
        work_terms=[
            (-n, *row)
            for n, row in enumerate(
                sample_rows(30, TIMESHEET_KEYS[2:], dates, weekly_schedules, dates)
            )
        ],
        absences=[
            (n, *row)
            for n, row in enumerate(
                sample_rows(40, TIMESHEET_KEYS, [None], dates, dates, absence_hours)
            )
        ],
    )


def _random_session(rng: random.Random, work_dates: list, hours: list) -> dict:
    entry = {
        field.column: rng.choices(["x", "", None], [30, 1, 1])[0]
        for field in wire.ENTRY_FIELDS
    }
    choices = {
        "timesheet_key": TIMESHEET_KEYS,
        "project_number": PROJECT_NUMBERS[:4],
        "task_key": TASK_KEYS[-4:],
        "task_name": TASK_NAMES,
        "client_name": ["Acme", "Acme", ""],
        "work_date": work_dates,
        "actual_hours": hours,
    }
    return entry | {column: rng.choice(values) for column, values in choices.items()}


def _random_responses(rng: random.Random) -> list[dict]:
    choices = {
        "user_name": PEOPLE,
        "timesheet_key": TIMESHEET_KEYS,
        "task_key": TASK_KEYS[-4:],
        "task_name": TASK_NAMES,
        "project_number": [*PROJECT_NUMBERS, 1.0, 2],
        "perc_comp": HOURS,
        "labels": [[], ["a"], None],
        **dict.fromkeys(
            ["employee_key", "department", "description", "priority"], PROJECT_NUMBERS
        ),
    }

    def sample_record(fields: tuple[wire.Field, ...]) -> dict:
        if fields == wire.ENTRY_FIELDS:
            entry = _random_session(rng, DATE_TEXTS, HOURS)
            return {field.wire_name: entry[field.column] for field in fields}
        return {
            field.wire_name: sample_value(field)
            for field in fields
            if rng.random() < 0.9
        }

    def sample_value(field: wire.Field) -> object:
        if isinstance(field.type, tuple):
            return sample_records(field.type)
        return rng.choice(choices.get(field.column, DATE_TEXTS))

    def sample_records(fields: tuple[wire.Field, ...]) -> list[dict]:
        return [sample_record(fields) for _ in range(rng.randrange(5))]

    responses = []
    for response_id in rng.sample(range(-500, 500), 300):
        endpoint = rng.choice(list(wire.RECORD_FIELDS))
        body = rng.choices(
            [sample_records(wire.RECORD_FIELDS[endpoint]), "{", "{}", None],
            [12, 1, 1, 1],
        )
        timestamp = rng.choice(
            ["2024-03-01", "2024-03-08 23:59:59", "2024-03-09", "2024-03-10 02:30"]
        )
        status = rng.choices([200, 400, 502, None], [12, 1, 1, 1])
        responses.append(
            make_response(
                response_id, endpoint, rng.choice(PROJECTS), *body, timestamp, *status
            )
        )
    return responses + rng.choices(responses, k=40)


def _random_calls(rng: random.Random) -> list[tuple]:
    calls = []
    for call_id in range(400):
        offset = timedelta(
            minutes=5 * rng.randrange(120), microseconds=rng.choice([0, 0, 1])
        )
        called_at = at("2024-03-09 20:00") + offset
        logged_at = called_at + timedelta(minutes=rng.choice([-7, 0, 1, 1, 95]))
        key = rng.choice(["a", "a", "", None])
        endpoint = rng.choice(["report", "report", "task"])
        outcome = rng.choice([(200, 5), (200, 40), (429, 1), (None, None)])
        calls.append((call_id, key, endpoint, called_at, *outcome, logged_at))
    return calls + rng.choices(calls, k=40)
