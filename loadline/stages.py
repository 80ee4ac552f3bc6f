"""Shared intermediate DataFrames, built from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadline.effort import estimates
from loadline.plans import capacity
from loadline.reports import progress
from loadline.settings import PlanSettings
from loadline.sources import conform
from loadline.sources.tables import Tables


def load_daily_sums(tables: Tables) -> DataFrame:
    """Load total daily hours by person, task name and client over the full history."""
    return estimates.aggregate_narrow_daily_hours(
        tables["time_entries"], tables["timesheets"]
    )


def load_recent_projects(tables: Tables, settings: PlanSettings) -> DataFrame:
    """Load the projects that are recent as of the run."""
    return capacity.get_recent_projects(
        conform.conform_report(tables["project_report"]), settings.cutoff
    )


def load_tasks(tables: Tables) -> DataFrame:
    """Load the task records with typed columns."""
    return conform.conform_tasks(tables["project_tasks"])


def load_completions(tables: Tables) -> DataFrame:
    """Load the completion records with typed columns."""
    return conform.conform_completions(tables["task_completions"])


def load_task_tables(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the task, completion and assignment records with typed columns."""
    return load_tasks(tables), load_completions(tables), tables["task_assignments"]


def load_planned_tasks(tables: Tables, settings: PlanSettings) -> DataFrame:
    """Load the plan's task records: those of recent projects, excluding client tasks."""
    internal_tasks = capacity.drop_client_tasks(
        load_tasks(tables), settings.client_task_pattern
    )
    return capacity.filter_tasks_by_project(
        load_recent_projects(tables, settings), internal_tasks
    )


def load_task_summaries(tables: Tables) -> DataFrame:
    """Load one row per task, with its name and its planned and actual start and end dates."""
    return progress.summarize_tasks(load_tasks(tables), load_completions(tables))
