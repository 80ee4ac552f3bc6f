"""Conform project data from the export or from API responses to a common typed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadline.functions.text import clean_project_number
from loadline.functions.times import wall_clock

# Columns that the API returns as date strings, by table.
DATE_TEXT_COLUMNS = {
    "project_report": ("first_task_start",),
    "project_tasks": ("act_start", "plan_start", "plan_complete"),
    "task_completions": ("act_complete",),
}


def conform_report(report_df: DataFrame) -> DataFrame:
    """Normalize the report's project numbers and parse ``first_task_start`` as a timestamp."""
    return _with_clean_project_number(_parse_date_columns(report_df, "project_report"))


def conform_tasks(tasks_df: DataFrame) -> DataFrame:
    """Normalize the tasks' project numbers and parse their date columns as timestamps."""
    return _with_clean_project_number(_parse_date_columns(tasks_df, "project_tasks"))


def conform_completions(completions_df: DataFrame) -> DataFrame:
    """Parse the completion date as a timestamp."""
    return _parse_date_columns(completions_df, "task_completions")


def _parse_date_columns(df: DataFrame, table_name: str) -> DataFrame:
    return df.withColumns(
        {name: wall_clock(name) for name in DATE_TEXT_COLUMNS[table_name]}
    )


def _with_clean_project_number(df: DataFrame) -> DataFrame:
    return df.withColumn("project_number", clean_project_number("project_number"))
