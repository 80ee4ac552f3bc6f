"""Effort estimation: sum time entries per day, average per client, then average across clients.

An estimate therefore measures hours per working day, not hours to complete a task, and all clients
are weighted equally regardless of size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize, staged
from loadline.functions.hours import hours_or_zero, hours_or_null
from loadline.functions.text import fingerprint
from loadline.operators.joins import left_join_children

# Grouping keys for aggregating time entries into daily totals.
DAY_KEYS = (
    "project_full_name",
    "project_number",
    "task_id",
    "work_date",
    "user_name",
    "service_code",
    "service_description",
    "task_name",
    "campaign_name",
    "client_name",
    "task_key",
)
ESTIMATE_KEYS = ("user_name", "task_name")
CLIENT_ESTIMATE_KEYS = (*ESTIMATE_KEYS, "client_name")
NARROW_DAY_KEYS = (*CLIENT_ESTIMATE_KEYS, "work_date", "work_high", "work_low")

_WORK_KEYS = tuple(key for key in DAY_KEYS if key not in NARROW_DAY_KEYS)


def get_timesheet_owners(timesheets: DataFrame) -> DataFrame:
    """Return distinct (timesheet, user) pairs so that duplicate headers don't fan out joins."""
    return timesheets.select("timesheet_key", "user_name").distinct()


@dataclass(frozen=True)
class MaterializedOwners:
    """Materialized output of :func:`get_timesheet_owners`, usable in place of the timesheets.

    Joining entries reads the owners up to three times. Without materialization, each read would
    shuffle all timesheet headers again.
    """

    pairs: DataFrame

    @classmethod
    def of(cls, timesheets: TimesheetSource) -> MaterializedOwners:
        """Materialize the owners for the lifetime of the application."""
        if isinstance(timesheets, cls):
            return timesheets
        return cls(materialize(cls._in_order(timesheets)))

    @classmethod
    @contextmanager
    def briefly(cls, timesheets: TimesheetSource) -> Iterator[MaterializedOwners]:
        """Materialize the owners for a ``with`` block. An existing instance is reused and kept."""
        if isinstance(timesheets, cls):
            yield timesheets
        else:
            with staged(
                timesheets.sparkSession, cls._in_order(timesheets)
            ) as owners_df:
                yield cls(owners_df)

    @staticmethod
    def _in_order(timesheets: DataFrame) -> DataFrame:
        """Sort owners by user within partitions to improve file and shuffle compression."""
        return get_timesheet_owners(timesheets).sortWithinPartitions(
            "user_name", "timesheet_key"
        )


TimesheetSource = DataFrame | MaterializedOwners


def named_entries(entries: DataFrame, timesheets: TimesheetSource) -> DataFrame:
    """Return one row per entry and timesheet owner, with a null ``user_name`` if unmatched."""
    joined_df = left_join_children(
        entries, ["timesheet_key"], MaterializedOwners.of(timesheets).pairs
    )
    return joined_df.withColumn("actual_hours", hours_or_null())


def has_required_keys(keys: Sequence[str] = DAY_KEYS) -> Column:
    """Check that all ``keys`` are non-null. Only rows with complete keys count toward estimates."""
    # Unlike `dropna`, per-column predicates are pushed down to the scan.
    return F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def aggregate_daily_hours(user_entries: DataFrame) -> DataFrame:
    """Compute daily totals, dropping entries with a null key and treating missing hours as 0."""
    hours = F.sum(hours_or_zero()).alias("actual_hours")
    return user_entries.filter(has_required_keys()).groupBy(*DAY_KEYS).agg(hours)


def aggregate_entries(entries: DataFrame, timesheets: TimesheetSource) -> DataFrame:
    """Join owners, then sum hours and count ``entries`` per daily group, including null keys.

    The seven project, task and service keys account for most of the row size but only distinguish
    a user's totals on the same date. They are shuffled as a 128-bit fingerprint instead:
    ``work_high`` and ``work_low``, which are null if any of the seven keys is null.
    """
    return _aggregate_by_day_keys(
        named_entries(_add_work_fingerprint(entries), timesheets)
    )


def repartition_entries(entries: DataFrame, timesheets: TimesheetSource) -> DataFrame:
    """Join entries to owners, drop rows with null keys and repartition by user and task name.

    The result has the grouping keys of :func:`aggregate_entries`, and aggregating it into daily
    totals and estimates needs no further shuffle. Rows per partition key scale with one user's
    work history, not with company size.
    """
    joined_df = named_entries(
        _add_work_fingerprint(entries.filter(has_required_keys(_WORK_KEYS))), timesheets
    )
    return joined_df.filter(has_required_keys(NARROW_DAY_KEYS)).repartition(
        *ESTIMATE_KEYS
    )


def filter_complete_groups(groups: DataFrame) -> DataFrame:
    """Filter the output of :func:`aggregate_entries` to daily totals with no null keys."""
    return groups.filter(has_required_keys(NARROW_DAY_KEYS)).drop("entries")


def aggregate_narrow_daily_hours(
    entries: DataFrame, timesheets: TimesheetSource
) -> DataFrame:
    """Compute :func:`aggregate_daily_hours` totals when user, task name and client are enough."""
    return filter_complete_groups(
        _aggregate_by_day_keys(repartition_entries(entries, timesheets))
    )


def client_estimates(daily_df: DataFrame) -> DataFrame:
    """Compute the mean daily total and its sample size (``days``) per user, task name and client."""
    return daily_df.groupBy(*CLIENT_ESTIMATE_KEYS).agg(
        F.avg("actual_hours").alias("estimate"), F.count("*").alias("days")
    )


def user_task_estimates(client_estimates: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the unweighted mean of the client estimates per user and task name."""
    return client_estimates.groupBy(*extra_keys, *ESTIMATE_KEYS).agg(
        F.avg("estimate").alias("estimate"), F.count("*").alias("clients")
    )


def _add_work_fingerprint(entries: DataFrame) -> DataFrame:
    high, low = (
        F.when(has_required_keys(_WORK_KEYS), hash_col)
        for hash_col in fingerprint(*_WORK_KEYS)
    )
    return entries.withColumns({"work_high": high, "work_low": low})


def _aggregate_by_day_keys(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*NARROW_DAY_KEYS).agg(
        F.sum(hours_or_zero()).alias("actual_hours"), F.count("*").alias("entries")
    )
