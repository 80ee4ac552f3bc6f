"""Tables initialized from the export and updated incrementally from API responses.

A merge writes only the refreshed timesheets or projects, regardless of the stored table's size.
Merges are atomic and idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.folders import cached
from loadline.operators.joins import lookup, union_all
from loadline.sinks.batch_store import BatchStore, BatchWriter, Table
from loadline.sources import records


class _MergedTable:
    """Base for tables that replace rows by group key. ``origin`` is ``stored`` or ``fetched``."""

    ROWS: Table

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = BatchStore(spark, folder, [self.ROWS, self.ROWS.replaced_by])

    def start_from(self, initial_df: DataFrame) -> None:
        """Load the initial rows, unless the table is already initialized."""
        if self._store.last_batch() < 0:
            self._apply({self.ROWS: initial_df.withColumn("origin", F.lit("stored"))})

    def rows(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._store.read(self.ROWS)

    def _next_batch(self) -> AbstractContextManager[BatchWriter]:
        return self._store.batch(self._store.last_batch() + 1)

    def _apply(self, changes: Mapping[Table, DataFrame]) -> None:
        with self._next_batch() as write:
            write(changes)


class TimesheetHistory(_MergedTable):
    """All time entries to date. Refetching a timesheet replaces all of its entries."""

    _SHEET = ("timesheet_key",)
    _REFRESHED = Table("refreshed_sheets", "timesheet_key string", _SHEET)
    _SET_ASIDE = Table("quarantine", records.ENTRY_SCHEMA)
    ROWS = Table(
        "time_entries", f"{records.SESSION_SCHEMA}, origin string", _SHEET, _REFRESHED
    )

    def merge(self, responses: DataFrame) -> None:
        """Merge the latest ``timesheet`` responses, deleting the entries of now-empty timesheets."""
        with cached(self._changes(responses)) as changes, self._next_batch() as write:
            timesheets = changes.filter("origin IS NULL")
            entries = changes.filter("origin IS NOT NULL")
            write({self._REFRESHED: timesheets})
            write(
                {
                    self.ROWS: entries.filter("is_refreshed"),
                    self._SET_ASIDE: entries.filter("is_refreshed IS NULL"),
                }
            )

    def set_aside(self) -> DataFrame:
        """Return the entries the last merge quarantined for matching none of its timesheets."""
        return self._store.read_latest_write(self._SET_ASIDE)

    def _changes(self, responses: DataFrame) -> DataFrame:
        """Union the refreshed timesheets (null ``origin``) with the entries left-joined to them.

        A single DataFrame lets both reuse the shuffles of the responses and the timesheet keys.
        """
        # Unlike `dropna`, this matches the filter inferred by the join, so both uses share a plan.
        keys = (
            records.timesheets(responses)
            .select(*self._SHEET)
            .filter("timesheet_key IS NOT NULL")
        )
        timesheets = keys.distinct().withColumn("is_refreshed", F.lit(True))
        entries = records.time_entries(responses).withColumn("origin", F.lit("fetched"))
        return union_all([timesheets, lookup(entries, timesheets, self._SHEET)])


class TaskTable(_MergedTable):
    """All task records. Each valid response is a full snapshot of its project's tasks."""

    _PROJECT = ("source_project",)
    _REFRESHED = Table("refreshed_projects", "source_project string", _PROJECT)
    ROWS = Table(
        "project_tasks",
        """source_project string, task_key string, project_number string, task_name string,
        act_start timestamp_ntz, plan_start timestamp_ntz, plan_complete timestamp_ntz,
        description string, origin string""",
        _PROJECT,
        _REFRESHED,
    )

    def merge(self, responses: DataFrame) -> None:
        """Merge the latest ``tasks`` responses. An empty list deletes all of the project's tasks."""
        with cached(responses):
            projects = responses.select(F.col("request_key").alias("source_project"))
            tasks = records.project_tasks(responses).withColumn(
                "origin", F.lit("fetched")
            )
            self._apply({self._REFRESHED: projects, self.ROWS: tasks})
