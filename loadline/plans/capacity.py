"""Transformations that build the plan and its derived lists from project data and estimates.

All inputs use the typed schemas of :mod:`loadline.sources.conform`. Extra task columns are passed
through to the plan. Input rows are not deduplicated, so duplicates fan out in joins. Lists that are
unaffected by duplicates are therefore built from the tasks rather than from the fanned-out plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.effort.estimates import ESTIMATE_KEYS
from loadline.functions.periods import is_in_period
from loadline.functions.times import time_literal
from loadline.operators.joins import left_join_children, lookup, union_all
from loadline.settings import CLIENT_TASK_PATTERN, Period

# A task key is scoped to the project under which it was requested.
TASK_KEY_COLUMNS = ("source_project", "task_key")

TASK_TIME_COLUMNS = ("act_start", "act_complete", "plan_start", "plan_complete")
TASK_SET_COLUMNS = (
    *TASK_KEY_COLUMNS,
    "project_number",
    "task_name",
    "user_name",
    *TASK_TIME_COLUMNS,
    "description",
)
PLAN_COLUMNS = (
    "project_number",
    *TASK_KEY_COLUMNS,
    "task_name",
    "user_name",
    *TASK_TIME_COLUMNS,
    "estimate",
    "description",
)


def get_recent_projects(report: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one row per project that has a report row starting strictly after ``cutoff``.

    Each project gets the minimum ``report_pos`` and the latest ``first_task_start`` of those rows.
    """
    is_recent = F.col("first_task_start") > time_literal(cutoff)
    return (
        report.filter(is_recent & F.col("project_number").isNotNull())
        .groupBy("project_number")
        .agg(
            F.min("report_pos").alias("report_pos"),
            F.max("first_task_start").alias("first_task_start"),
        )
    )


def limit_projects(projects: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` recent projects in report order, for a trial run."""
    return projects.orderBy("report_pos").limit(count)


def filter_by_source_project(df: DataFrame, projects: DataFrame) -> DataFrame:
    """Keep the rows whose ``source_project`` is in ``projects``."""
    project_numbers = projects.select(F.col("project_number").alias("source_project"))
    return lookup(df, project_numbers, ["source_project"], "left_semi")


def join_task_details(tasks: DataFrame, *details: DataFrame) -> DataFrame:
    """Left-join tasks to ``details`` (completions or assignments), giving one row per combination.

    A task with no match in a detail table is kept, with nulls. The join on task keys is null-safe.
    """
    return left_join_children(tasks, TASK_KEY_COLUMNS, *details)


def filter_tasks_missing_detail(
    tasks: DataFrame, details: DataFrame, column: str
) -> DataFrame:
    """Keep the tasks for which :func:`join_task_details` yields a null ``column``, without fan-out."""
    per_task = details.groupBy(*TASK_KEY_COLUMNS).agg(
        F.bool_and(F.col(column).isNotNull()).alias("is_filled")
    )
    return lookup(
        tasks,
        per_task.filter("is_filled"),
        TASK_KEY_COLUMNS,
        "left_anti",
        match_nulls=True,
    )


def drop_client_tasks(
    tasks: DataFrame, pattern: str = CLIENT_TASK_PATTERN
) -> DataFrame:
    """Drop the tasks whose name contains a match for ``pattern``. Tasks with a null name are kept."""
    return tasks.filter(
        F.col("task_name").isNull() | ~F.col("task_name").rlike(pattern)
    )


def filter_tasks_by_project(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Keep the tasks whose ``project_number`` is in ``projects``, regardless of source project."""
    return lookup(
        tasks, projects.select("project_number"), ["project_number"], "left_semi"
    )


def join_projects_to_tasks(
    projects: DataFrame, tasks: DataFrame, *details: DataFrame
) -> DataFrame:
    """Join projects to their tasks and details, with a null-padded row for projects without tasks.

    This is equivalent to a left join from projects to the output of :func:`join_task_details`. It
    is written with tasks on the left so that a project with a large share of them can be split.
    """
    task_projects = tasks.select("project_number").distinct()
    empty_projects = projects.select("project_number").join(
        task_projects, "project_number", "left_anti"
    )
    df = union_all(
        [
            join_task_details(filter_tasks_by_project(projects, tasks), *details),
            empty_projects,
        ]
    )
    return reorder_columns(df, PLAN_COLUMNS)


def with_estimates(df: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add each assignee's own full estimate for the task name, or null if they have no history."""
    estimate_lookup = estimates.select(*ESTIMATE_KEYS, "estimate")
    return reorder_columns(lookup(df, estimate_lookup, ESTIMATE_KEYS), PLAN_COLUMNS)


def build_plan(
    projects: DataFrame,
    tasks: DataFrame,
    completions: DataFrame,
    assignments: DataFrame,
    estimates: DataFrame,
    client_task_pattern: str = CLIENT_TASK_PATTERN,
) -> DataFrame:
    """Build the plan: one row per project, task, completion and assignee, including finished tasks.

    Client tasks are dropped after the join, so a project with only client tasks is excluded, while
    a project with no tasks at all is kept as a reminder to create some.
    """
    df = join_projects_to_tasks(projects, tasks, completions, assignments)
    return with_estimates(drop_client_tasks(df, client_task_pattern), estimates)


def filter_from_period_end(plan: DataFrame, period: Period) -> DataFrame:
    """Keep the rows that are planned to start at or after both bounds of the period."""
    return plan.filter(
        F.col("plan_start") >= time_literal(max(period.start, period.end))
    )


def watch_list(plan: DataFrame, period: Period) -> DataFrame:
    """Return the distinct projects with work in :func:`filter_from_period_end`, assigned or not."""
    return filter_from_period_end(plan, period).select("project_number").distinct()


def filter_unassigned(plan: DataFrame) -> DataFrame:
    """Keep the rows with no assignee, including those for projects without tasks."""
    return plan.filter(F.col("user_name").isNull())


def find_unstaffed_tasks(
    tasks: DataFrame, assignments: DataFrame, period: Period
) -> DataFrame:
    """Return the tasks planned to start within the period that have a missing or null assignee."""
    return filter_tasks_missing_detail(
        tasks.filter(is_in_period(F.col("plan_start"), period)),
        assignments,
        "user_name",
    )


def find_unstaffed_projects(
    tasks: DataFrame, assignments: DataFrame, period: Period
) -> DataFrame:
    """Aggregate :func:`find_unstaffed_tasks` into a task count and earliest start per project."""
    return (
        find_unstaffed_tasks(tasks, assignments, period)
        .groupBy("project_number", "task_key")
        .agg(F.min("plan_start").alias("plan_start"))
        .groupBy("project_number")
        .agg(
            F.count("*").alias("unstaffed_tasks"),
            F.min("plan_start").alias("first_start"),
        )
    )


def reorder_columns(df: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Move ``leading_cols`` to the front, skipping any that don't exist."""
    columns = df.columns
    return df.select(
        *(name for name in leading_cols if name in columns),
        *(name for name in columns if name not in leading_cols),
    )
