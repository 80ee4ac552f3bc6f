"""Jobs that merge and compare API fetches, reading from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadline.folders import new_checkpoint_path
from loadline.functions.hours import hours_or_null
from loadline.history import batches, changes
from loadline.history.merges import TaskTable, TimesheetHistory
from loadline.sinks.destination import Destination
from loadline.sources import conform, responses
from loadline.sources.tables import Tables


def merge_timesheet_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the latest timesheet responses into the stored entries, keyed by timesheet."""
    tables = Tables(spark, data_dir)
    history = TimesheetHistory(spark, output or new_checkpoint_path(spark, "history"))
    history.start_from(
        tables["time_entries"].withColumn("actual_hours", hours_or_null())
    )
    history.merge(responses.decode_latest(tables["api_responses"], "timesheet"))
    return history.rows()


def merge_project_tasks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the latest task responses into the stored tasks, keyed by project."""
    tables = Tables(spark, data_dir)
    tasks = TaskTable(spark, output or new_checkpoint_path(spark, "tasks"))
    tasks.start_from(conform.conform_tasks(tables["project_tasks"]))
    tasks.merge(responses.decode_latest(tables["api_responses"], "tasks"))
    return tasks.rows()


def union_task_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the exported tasks and every fetched batch in one table, matching columns by name."""
    batch_dfs = [
        batches.build_stored_batch(Tables(spark, data_dir)["project_tasks"]),
        batches.build_fetched_batches(_read_task_responses(spark, data_dir)),
    ]
    return batches.append_batches(
        batch_dfs, f"{Destination.at(spark, output).folder}/task_batches"
    )


def task_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks added, removed, renamed or moved between the last two fetches."""
    return changes.detect_task_changes(_read_task_responses(spark, data_dir))


def assignment_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the validity intervals of each user's task assignments."""
    history = changes.build_assignment_history(_read_task_responses(spark, data_dir))
    return Destination.at(spark, output).replace("assignment_history", history)


def _read_task_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.decode(Tables(spark, data_dir)["api_responses"], "tasks")
