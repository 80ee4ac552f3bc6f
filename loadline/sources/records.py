"""Flatten decoded responses into typed tables.

Each function takes decoded responses from the matching endpoint, usually the latest valid ones.
Records are not filtered or deduplicated, and a child keeps its own key even if it differs from its
parent's. If responses were decoded with unknown fields, each row keeps its own as a map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize
from loadline.functions.times import wall_clock
from loadline.operators.joins import lookup
from loadline.operators.ordering import with_offsets
from loadline.sources import conform, wire

# Optional task fields that the API may return but the stored export doesn't have.
EXTRA_TASK_COLUMNS = ("priority", "perc_comp", "labels", "other_fields")

# Work session columns, shared by the tables that store sessions.
SESSION_SCHEMA = """
    timesheet_key string, project_full_name string, project_number string, task_id string,
    work_date timestamp_ntz, service_code string, service_description string, task_name string,
    campaign_name string, client_name string, task_key string, actual_hours double"""
ENTRY_SCHEMA = f"employee_key string, {SESSION_SCHEMA}, comments string"


def flatten(decoded_df: DataFrame, endpoint: str, *passthrough_cols: str) -> DataFrame:
    """Return one row per record with its ``request_key``, zero-based ``position`` and raw fields.

    ``passthrough_cols`` names additional response columns to keep.
    """
    response_cols = ["request_key", *passthrough_cols]
    exploded_df = _explode_with_position(
        decoded_df, response_cols, "records", "further"
    )
    field_exprs = wire.columns("element", wire.RECORD_FIELDS[endpoint])
    unknown_exprs = _exprs_if_column_exists(
        exploded_df, "further", "further.own AS other_fields", "further.children"
    )
    return exploded_df.selectExpr(
        *response_cols, "position", *field_exprs, *unknown_exprs
    )


def _explode_with_position(
    rows: DataFrame, passthrough_cols: Sequence[str], array_col: str, unknown_col: str
) -> DataFrame:
    """Explode ``array_col`` to ``position`` and ``element``, zipped with ``unknown_col`` if any."""
    zip_args = ", ".join(
        [array_col, *_exprs_if_column_exists(rows, unknown_col, unknown_col)]
    )
    exploded_df = rows.selectExpr(
        *passthrough_cols, f"posexplode(arrays_zip({zip_args})) AS (position, pair)"
    )
    unknown_exprs = _exprs_if_column_exists(
        rows, unknown_col, f"pair.{unknown_col} AS further"
    )
    return exploded_df.selectExpr(
        *passthrough_cols, "position", f"pair.{array_col} AS element", *unknown_exprs
    )


def _exprs_if_column_exists(
    rows: DataFrame, column: str, *expressions: str
) -> Sequence[str]:
    return expressions if column in rows.columns else ()


def explode_unknown_fields(decoded_df: DataFrame) -> DataFrame:
    """Return one row per unknown ``field`` of a record, or of its child at ``child_position``."""
    return (
        decoded_df.selectExpr(
            "endpoint", "request_key", "posexplode(further) AS (position, found)"
        )
        .selectExpr(
            "*", "posexplode(array(found.own) || ifnull(found.children, array()))"
        )
        .selectExpr(
            "endpoint",
            "request_key",
            "position",
            "nullif(pos, 0) - 1 AS child_position",
            "explode(col) AS (field, value)",
        )
    )


def employees(decoded_df: DataFrame) -> DataFrame:
    """Return one row per employee record, with its ``page`` and ``position`` in the listing."""
    return flatten(decoded_df, "employee").select(
        F.col("request_key").alias("page"),
        "position",
        "employee_key",
        "user_name",
        "department",
    )


def timesheets(decoded_df: DataFrame) -> DataFrame:
    """Return one row per timesheet header, with its entry count."""
    return flatten(decoded_df, "timesheet").select(
        F.col("request_key").alias("employee_key"),
        "position",
        "timesheet_key",
        "user_name",
        wall_clock("start_date").cast("date").alias("start_date"),
        F.coalesce(F.array_size("entries"), F.lit(0)).cast("long").alias("entry_count"),
    )


def time_entries(decoded_df: DataFrame) -> DataFrame:
    """Return one row per time entry. Empty timesheets produce no rows."""
    entries_df = _explode_with_position(
        flatten(decoded_df, "timesheet"), ["request_key"], "entries", "children"
    )
    unknown_exprs = _exprs_if_column_exists(
        entries_df, "further", "further AS other_fields"
    )
    return (
        entries_df.selectExpr(
            "request_key AS employee_key", "element.*", *unknown_exprs
        )
        .withColumnsRenamed(
            {field.wire_name: field.column for field in wire.ENTRY_FIELDS}
        )
        .withColumn("work_date", wall_clock("work_date"))
    )


def extract_report_lines(decoded_df: DataFrame) -> DataFrame:
    """Return one row per line of the project report.

    ``report_pos`` is a struct of page and position that sorts in report order.
    """
    report_pos = F.struct(F.col("request_key").alias("page"), "position").alias(
        "report_pos"
    )
    lines_df = flatten(decoded_df, "report").select(report_pos, "*")
    return conform.conform_report(lines_df.drop("request_key", "position", "children"))


def project_report(decoded_df: DataFrame) -> DataFrame:
    """Return :func:`extract_report_lines` with a contiguous zero-based index across all pages."""
    lines_df = materialize(
        extract_report_lines(decoded_df).selectExpr(
            "report_pos.*", "* EXCEPT (report_pos)"
        )
    )
    page_counts = (
        lines_df.groupBy("page").count().withColumn("endpoint", F.lit("report"))
    )
    page_offsets = with_offsets(
        page_counts, ["endpoint"], ["page"], F.col("count")
    ).select("page", "offset")
    return lookup(lines_df, page_offsets, ["page"], "inner").selectExpr(
        "offset + position AS report_pos", "* EXCEPT (page, position, offset)"
    )


def project_tasks(decoded_df: DataFrame) -> DataFrame:
    """Return one row per task record, with the requested project as ``source_project``."""
    tasks_df = flatten(decoded_df, "tasks").withColumnRenamed(
        "request_key", "source_project"
    )
    return conform.conform_tasks(tasks_df.drop("assignees", "children"))


def task_assignments(decoded_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per task and assignee from the ``tasks`` endpoint's responses."""
    tasks_df = flatten(decoded_df, "tasks", *passthrough_cols)
    assignees_df = _explode_with_position(
        tasks_df, ["request_key", *passthrough_cols], "assignees", "children"
    )
    return assignees_df.selectExpr(
        "request_key AS source_project",
        *wire.columns("element", wire.ASSIGNEE_FIELDS),
        *passthrough_cols,
        *_exprs_if_column_exists(assignees_df, "further", "further AS assignee_fields"),
    )


def task_completions(decoded_df: DataFrame) -> DataFrame:
    """Return one row per record of the ``task`` endpoint, the only source of completion times."""
    return conform.conform_completions(
        flatten(decoded_df, "task").select(
            F.col("request_key").alias("source_project"), "task_key", "act_complete"
        )
    )


def with_empty_sheets(decoded_df: DataFrame) -> DataFrame:
    """Add ``empty_sheets``, the only record-level data that :func:`timesheet_rejects` needs."""
    sheet_struct = "struct(position, sheet.TimeSheetKey AS timesheet_key)"
    sheet_if_empty = f"(sheet, position) -> if(array_size(sheet.TimeEntries) > 0, NULL, {sheet_struct})"
    return decoded_df.selectExpr(
        "*", f"array_compact(transform(records, {sheet_if_empty})) AS empty_sheets"
    )


def timesheet_rejects(responses_df: DataFrame) -> DataFrame:
    """Return the distinct responses and timesheets that yield no entries.

    Expects the output of :func:`with_empty_sheets`. ``reject_reason`` is ``http_error``,
    ``malformed_json`` or ``no_timesheets`` for a response, and ``no_entries`` for a timesheet,
    which also has a ``position`` and a ``timesheet_key``.
    """
    reject_reason = (
        F.when(F.col("outcome").isin("http_error", "malformed_json"), F.col("outcome"))
        .when(F.coalesce("record_count", F.lit(0)) == 0, "no_timesheets")
        .when(F.col("position").isNotNull(), "no_entries")
    )
    return (
        responses_df.select("*", F.inline_outer("empty_sheets"))
        .select(
            "response_id",
            "position",
            F.col("request_key").alias("employee_key"),
            "timesheet_key",
            "status",
            reject_reason.alias("reject_reason"),
        )
        .filter(F.col("reject_reason").isNotNull())
        .distinct()
    )
