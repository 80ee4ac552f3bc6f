"""Copy the test tables and inject key skew, nulls and duplicate rows."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

from loadline.sources.tables import SCHEMAS
from tests.support import read_rows, write_tables

NON_NULL_COLUMNS = {
    "api_responses": {"response_id", "endpoint", "request_key", "fetched_at"},
    "api_calls": {"call_id", "endpoint", "called_at", "logged_at"},
    "employees": set(),
    "timesheets": {"employee_key"},
    "time_entries": {"entry_id", "entered_at"},
    "project_report": {"report_pos"},
    "project_tasks": {"source_project"},
    "task_completions": {"source_project"},
    "task_assignments": {"source_project"},
    "plan_runs": {"run_id", "as_of"},
    "work_terms": {"terms_id"},
    "absences": {"absence_id"},
}
# For each of these columns, a third of the rows are set to its most common value.
SKEWED_COLUMNS = {
    "api_calls": ["quota_key", "called_at"],
    "employees": ["department"],
    "time_entries": ["timesheet_key", "task_name", "project_number", "entry_id"],
    "project_tasks": ["task_name"],
    "task_assignments": ["user_name"],
    "work_terms": ["employee_key"],
    "absences": ["employee_key"],
}
# Rows that share one of these IDs must be exact duplicates.
ID_COLUMNS = {
    "api_responses": "response_id",
    "api_calls": "call_id",
    "absences": "absence_id",
}
TABLES_WITHOUT_DUPLICATES = {"project_report", "plan_runs", "work_terms"}


def write_messy_copy(source_dir: str, output_dir: Path, seed: int = 5) -> str:
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        **{name: _make_messy_rows(source_dir, name, rng) for name in SCHEMAS},
    )


def _make_messy_rows(source_dir: str, table: str, rng: random.Random) -> list[dict]:
    rows = read_rows(source_dir, table)
    if table in ID_COLUMNS:
        rows = list({row[ID_COLUMNS[table]]: row for row in rows}.values())
    for column in SKEWED_COLUMNS.get(table, []):
        ((hot_key, _),) = Counter(row[column] for row in rows).most_common(1)
        for row in rng.sample(rows, len(rows) // 3):
            row[column] = hot_key
    for row in rows:
        row.update(
            {
                c: None
                for c in row
                if c not in NON_NULL_COLUMNS[table] and rng.random() < 0.03
            }
        )
    if table not in TABLES_WITHOUT_DUPLICATES:
        rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 20
    return rng.sample(rows, len(rows))
