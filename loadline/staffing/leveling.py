"""Level workloads so that no one is booked beyond capacity in any period of the horizon.

Each booking's hours per period are allocated in three steps, from least to most disruptive:

1. Each person keeps their most urgent work, up to their capacity for the period.
2. Overflow is reassigned to active colleagues in the same department, in descending order of their
   spare capacity in that period. The work stays on schedule.
3. Remaining overflow is shifted to the person's own spare capacity in later periods, oldest first.

Hours that cannot be allocated within the horizon are reported as deferred. Hours planned before or
after the horizon are also reported, so the output accounts for every booked hour. Work is allocated
in quarter-hour units, matching the time entries, and partial units are rounded up.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadline.folders import materialize, materialize_with_metrics
from loadline.functions.aggregates import total
from loadline.functions.periods import half_month_start, workdays_between
from loadline.operators.allocation import allocate
from loadline.operators.joins import lookup, union_all
from loadline.operators.ordering import with_offsets
from loadline.settings import PlanSettings
from loadline.staffing.bookings import (
    BOOKING_KEY_COLUMNS,
    split_by_period,
    compute_period_loads,
)

UNITS_PER_HOUR = 4

_PERSON_PERIOD_COLUMNS = ("user_name", "period_start")


def get_active_people(
    timesheets: DataFrame, as_of: datetime, lookback_days: int = 90
) -> DataFrame:
    """Return the users with recent timesheets. The employees table also includes former staff."""
    is_recent = F.col("start_date") >= as_of.date() - timedelta(days=lookback_days)
    return timesheets.filter(is_recent).select("user_name").distinct()


def level_bookings(
    employees: DataFrame,
    active_people: DataFrame,
    bookings: DataFrame,
    settings: PlanSettings,
) -> DataFrame:
    """Allocate booked hours to people and periods, reassigning only to ``active_people``.

    Each row allocates ``hours`` of a task, originally ``booked_to`` a person in ``planned_period``,
    to ``user_name`` in ``period_start``. Its ``action`` is ``kept``, ``reassigned``, ``shifted`` or
    ``deferred``; deferred rows have a null ``period_start``. Bookings without an estimate are
    marked ``unestimated`` and keep their person and period, with null hours. The portions of a
    booking before and after the horizon are marked ``elapsed`` and ``beyond_horizon``. Each is one
    row with a null ``period_start``, whose ``planned_period`` is the period the portion starts in.
    """
    bookings = materialize(bookings)
    work = _compute_work_per_period(bookings, settings)
    loads = compute_period_loads(employees, bookings, settings.horizon, settings)
    spare_capacity = materialize(_compute_spare_capacity(loads, work))
    max_units = max(
        1,
        math.ceil(max(map(settings.hours_offered, settings.horizon)) * UNITS_PER_HOUR),
    )

    retained, overflow = _split_at_capacity(work, spare_capacity)
    active_capacity = spare_capacity.join(active_people, "user_name", "left_semi")
    is_unallocated = F.col("supply").isNull()
    overflow_allocations, metrics = materialize_with_metrics(
        _reassign_overflow(overflow, active_capacity, max_units),
        waiting=F.count_if(is_unallocated),
    )
    reassigned = overflow_allocations.filter(~is_unallocated)

    original_user = F.col("demand.user_name")
    planned_period = F.col("demand.period_start")
    allocations = [
        _format_allocations(
            retained,
            original_user,
            planned_period,
            F.nvl2("units", F.lit("kept"), F.lit("unestimated")),
        ),
        _format_allocations(
            reassigned, F.col("supply.user_name"), planned_period, F.lit("reassigned")
        ),
        _format_allocations(
            _compute_work_outside_horizon(bookings, settings),
            original_user,
            F.lit(None),
            F.col("action"),
        ),
    ]
    if metrics["waiting"]:
        postponed = _postpone(
            overflow_allocations.filter(is_unallocated),
            reassigned,
            spare_capacity,
            max_units,
        )
        shifted_period = F.col("supply.period_start")
        action = F.nvl2(shifted_period, F.lit("shifted"), F.lit("deferred"))
        allocations.append(
            _format_allocations(postponed, original_user, shifted_period, action)
        )
    return union_all(allocations)


def _compute_work_per_period(bookings: DataFrame, settings: PlanSettings) -> DataFrame:
    """Return ``units`` per booking and period, keyed by a ``demand`` that sorts by urgency."""
    dated_bookings = bookings.withColumns(
        {"due": F.col("last_day"), "begins": F.col("first_day")}
    )
    return (
        split_by_period(dated_bookings, settings.horizon)
        .filter(F.col("workdays") > 0)
        .select(
            *_PERSON_PERIOD_COLUMNS,
            F.struct("period_start", "due", "begins", *BOOKING_KEY_COLUMNS).alias(
                "demand"
            ),
            _hours_to_units(F.col("expected_hours")).alias("units"),
        )
    )


def _compute_work_outside_horizon(
    bookings: DataFrame, settings: PlanSettings
) -> DataFrame:
    """Return each booking's ``units`` before and after the horizon."""
    horizon = settings.whole_horizon
    one_day = timedelta(days=1)
    day_before = F.lit(horizon.first_day - one_day)
    day_after = F.lit(horizon.last_day + one_day)
    date_ranges = {
        "elapsed": (F.col("first_day"), F.least("last_day", day_before)),
        "beyond_horizon": (F.greatest("first_day", day_after), F.col("last_day")),
    }
    return union_all(
        bookings.filter(workdays_between(start, end) > 0).select(
            F.struct(
                half_month_start(start).alias("period_start"), *BOOKING_KEY_COLUMNS
            ).alias("demand"),
            _hours_to_units(F.col("estimate") * workdays_between(start, end)).alias(
                "units"
            ),
            F.lit(action).alias("action"),
        )
        for action, (start, end) in date_ranges.items()
    )


def _hours_to_units(hours: Column) -> Column:
    units = F.ceil(F.round(hours * UNITS_PER_HOUR, 6))
    return F.when(units < 0, 0).otherwise(units)


def _compute_spare_capacity(loads: DataFrame, work: DataFrame) -> DataFrame:
    """Return ``capacity`` and ``spare`` (negative if overbooked) units per person and period."""
    booked_units = work.groupBy(*_PERSON_PERIOD_COLUMNS).agg(
        F.sum("units").alias("booked")
    )
    capacity = F.floor(F.col("available_hours") * UNITS_PER_HOUR)
    return loads.join(booked_units, list(_PERSON_PERIOD_COLUMNS), "left").select(
        *_PERSON_PERIOD_COLUMNS,
        "department",
        capacity.alias("capacity"),
        (capacity - F.coalesce("booked", F.lit(0))).alias("spare"),
    )


def _split_at_capacity(
    work: DataFrame, spare_capacity: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split work into retained and overflow units. Only overbooked periods are sorted."""
    joined = lookup(work, spare_capacity, _PERSON_PERIOD_COLUMNS)
    is_overbooked = F.coalesce(
        (F.col("spare") < 0) & (F.col("units") > 0), F.lit(False)
    )
    queue = with_offsets(
        joined.filter(is_overbooked), _PERSON_PERIOD_COLUMNS, ["demand"], F.col("units")
    )
    retained_units = F.least(
        "units", F.greatest(F.col("capacity") - F.col("offset"), F.lit(0))
    )
    retained = queue.withColumn("units", retained_units).filter(F.col("units") > 0)
    overflow = queue.withColumn("units", F.col("units") - retained_units).filter(
        F.col("units") > 0
    )
    return union_all([joined.filter(~is_overbooked), retained]), overflow


def _reassign_overflow(
    overflow: DataFrame, spare_capacity: DataFrame, max_units: int
) -> DataFrame:
    """Allocate overflow within each department and period. Null departments never match."""
    group_keys = ["department", "period_start"]
    most_spare_first = F.struct((-F.col("spare")).alias("rank"), "user_name").alias(
        "supply"
    )
    units = F.col("spare").alias("units")
    supply = spare_capacity.filter(F.col("spare") > 0).select(
        *group_keys, most_spare_first, units
    )
    return allocate(
        overflow.select(*group_keys, "demand", "units"), supply, group_keys, max_units
    )


def _postpone(
    backlog: DataFrame, reassigned: DataFrame, spare_capacity: DataFrame, max_units: int
) -> DataFrame:
    """Allocate each person's backlog to their own spare capacity in later periods."""
    backlog = backlog.select("demand.user_name", "period_start", "demand", "units")
    deductions = reassigned.select(
        "supply.user_name", "period_start", (-F.col("units")).alias("spare")
    )
    period_totals = (
        union_all([spare_capacity, deductions, backlog])
        .groupBy(*_PERSON_PERIOD_COLUMNS)
        .agg(
            F.greatest(F.sum("spare"), F.lit(0)).alias("spare"),
            total("units").alias("units"),
        )
    )
    # Spare capacity can only absorb work from earlier periods. Cumulative unused capacity is the
    # running maximum of cumulative spare capacity minus earlier backlog (Lindley's recursion).
    person_window = Window.partitionBy("user_name").orderBy("period_start")
    surplus = F.sum(F.col("spare") - F.col("units")).over(person_window) + F.col(
        "units"
    )
    usable_units = F.col("spare") - (
        F.col("unused") - F.lag("unused", 1, 0).over(person_window)
    )
    supply = (
        period_totals.withColumn("lead", surplus)
        .withColumn("unused", F.max("lead").over(person_window))
        .select(
            "user_name",
            F.struct("period_start").alias("supply"),
            usable_units.alias("units"),
        )
        .filter(F.col("units") > 0)
    )
    return allocate(backlog.drop("period_start"), supply, ["user_name"], max_units)


def _format_allocations(
    work: DataFrame, person: Column, period: Column, action: Column
) -> DataFrame:
    return work.select(
        "demand.project_number",
        "demand.task_key",
        F.col("demand.user_name").alias("booked_to"),
        F.col("demand.period_start").alias("planned_period"),
        person.alias("user_name"),
        period.alias("period_start"),
        (F.col("units") / UNITS_PER_HOUR).alias("hours"),
        action.alias("action"),
    )
