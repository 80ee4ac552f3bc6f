"""Schemas of the records returned by the API. Adding a field only takes one line here."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

TEXT = "string"
NUMBER = "double"
TEXT_LIST = "array<string>"


class Field(NamedTuple):
    """A record field: its case-sensitive JSON name, its column name and its type.

    For an array of records, ``type`` is the tuple of nested fields. ``is_extra`` marks purely
    descriptive fields that no step of the plan depends on.
    """

    wire_name: str
    column: str
    type: str | tuple[Field, ...] = TEXT
    is_extra: bool = False


# API record fields. Wire names match the API's spelling exactly.
EMPLOYEE_FIELDS = (
    Field("employeeKey", "employee_key"),
    Field("userName", "user_name"),
    Field("department", "department", is_extra=True),
)
SESSION_FIELDS = (
    Field("timeSheetKey", "timesheet_key"),
    Field("projectFullName", "project_full_name"),
    Field("projectNumber", "project_number"),
    Field("taskID", "task_id"),
    Field("workDate", "work_date"),
    Field("serviceCode", "service_code"),
    Field("serviceDescription", "service_description"),
    Field("taskName", "task_name"),
    Field("campaignName", "campaign_name"),
    Field("clientName", "client_name"),
    Field("taskKey", "task_key"),
    Field("actualHours", "actual_hours", NUMBER),
)
ENTRY_FIELDS = (*SESSION_FIELDS, Field("comments", "comments", is_extra=True))
SHEET_HEADER_FIELDS = (
    Field("TimeSheetKey", "timesheet_key"),
    Field("UserName", "user_name"),
    Field("StartDate", "start_date"),
)
SHEET_FIELDS = (*SHEET_HEADER_FIELDS, Field("TimeEntries", "entries", ENTRY_FIELDS))
REPORT_LINE_FIELDS = (
    Field("project_Number", "project_number"),
    Field("first_Task_Start_Date", "first_task_start"),
)
ASSIGNEE_FIELDS = (
    Field("taskKey", "task_key"),
    Field("userName", "user_name"),
)
TASK_FIELDS = (
    Field("taskKey", "task_key"),
    Field("projectNumber", "project_number"),
    Field("taskName", "task_name"),
    Field("actStart", "act_start"),
    Field("planStart", "plan_start"),
    Field("planComplete", "plan_complete"),
    Field("description", "description", is_extra=True),
    Field("priority", "priority", is_extra=True),
    Field("percComp", "perc_comp", NUMBER, is_extra=True),
    Field("labels", "labels", TEXT_LIST, is_extra=True),
    Field("taskUser", "assignees", ASSIGNEE_FIELDS),
)
COMPLETION_FIELDS = (
    Field("taskKey", "task_key"),
    Field("actComplete", "act_complete"),
)

RECORD_FIELDS = {
    "employee": EMPLOYEE_FIELDS,
    "timesheet": SHEET_FIELDS,
    "report": REPORT_LINE_FIELDS,
    "tasks": TASK_FIELDS,
    "task": COMPLETION_FIELDS,
}

# Spark can't prune fields inside a parse, so jobs needing fewer entry fields use narrower schemas.
SHEET_FIELDS_WITHOUT_COMMENTS = (
    *SHEET_HEADER_FIELDS,
    Field("TimeEntries", "entries", SESSION_FIELDS),
)
SHEET_FIELDS_WITH_ENTRY_KEYS = (
    *SHEET_HEADER_FIELDS,
    Field("TimeEntries", "entries", SESSION_FIELDS[:1]),
)


def drop_extra_fields(fields: Sequence[Field]) -> tuple[Field, ...]:
    """Recursively remove the fields marked ``is_extra`` from a schema."""
    return tuple(
        (
            field._replace(type=drop_extra_fields(field.type))
            if isinstance(field.type, tuple)
            else field
        )
        for field in fields
        if not field.is_extra
    )


def list_type(fields: Sequence[Field]) -> str:
    """Return the Spark DDL type for an array of records, using the fields' wire names."""
    types = (list_type(f.type) if isinstance(f.type, tuple) else f.type for f in fields)
    return f"array<struct<{', '.join(f'{f.wire_name}: {t}' for f, t in zip(fields, types))}>>"


def columns(struct_col: str, fields: Sequence[Field]) -> list[str]:
    """Return select expressions that alias a struct's fields from wire names to column names."""
    return [f"{struct_col}.{field.wire_name} AS {field.column}" for field in fields]
