"""Bookings: a person's assignment to an open task, with a date range and hours per workday."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadline.folders import materialize
from loadline.functions.aggregates import total
from loadline.functions.hours import hours_or_zero
from loadline.functions.periods import (
    explode_periods,
    workday_number,
    workday_of_number,
    workdays_between,
)
from loadline.functions.text import clean_project_number
from loadline.operators.joins import lookup, salted_inner_join, union_all
from loadline.plans.capacity import TASK_KEY_COLUMNS
from loadline.reports.progress import deduplicate_assignments, get_latest_completions
from loadline.settings import Period, PlanSettings

BOOKING_KEY_COLUMNS = ("project_number", "task_key", "user_name")


def get_assigned_tasks(
    tasks: DataFrame, completions: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Join deduplicated inputs into plan rows that yield the same bookings as the full plan."""
    task_intervals = tasks.groupBy(
        "project_number", *TASK_KEY_COLUMNS, "task_name"
    ).agg(
        F.min("plan_start").alias("plan_start"),
        F.max("plan_complete").alias("plan_complete"),
    )
    tasks_with_completions = lookup(
        task_intervals, get_latest_completions(completions), TASK_KEY_COLUMNS
    )
    return lookup(
        tasks_with_completions,
        deduplicate_assignments(assignments),
        TASK_KEY_COLUMNS,
        "inner",
    )


def open_bookings(plan: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Build one booking per person and open task in the plan that has a valid date range."""
    workdays = workdays_between(F.col("first_day"), F.col("last_day"))
    return (
        plan.filter(F.col("task_key").isNotNull() & F.col("user_name").isNotNull())
        .groupBy(*extra_group_cols, *BOOKING_KEY_COLUMNS)
        .agg(
            F.min("plan_start").cast("date").alias("first_day"),
            F.max("plan_complete").cast("date").alias("last_day"),
            F.max("estimate").alias("estimate"),
            F.count("act_complete").alias("completions"),
        )
        .filter((F.col("completions") == 0) & (F.col("first_day") <= F.col("last_day")))
        .drop("completions")
        .withColumns(
            {"workdays": workdays, "expected_hours": F.col("estimate") * workdays}
        )
    )


def split_by_period(bookings: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Split each booking into one row per overlapping period, clipped to that period."""
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    return (
        bookings.filter(
            (first_day <= periods[-1].last_day) & (last_day >= periods[0].first_day)
        )
        .select("*", explode_periods(periods))
        .withColumn("first_day", F.greatest(first_day, "period_start"))
        .withColumn("last_day", F.least(last_day, "period_end"))
        .filter(first_day <= last_day)
        .withColumn("workdays", workdays_between(first_day, last_day))
        .withColumn("expected_hours", F.col("estimate") * F.col("workdays"))
    )


def _workdays_in_period(period: Period) -> Column:
    first_day = F.greatest("first_day", F.lit(period.first_day))
    overlap_workdays = workdays_between(
        first_day, F.least("last_day", F.lit(period.last_day))
    )
    return F.when(F.col("first_day").isNotNull(), overlap_workdays)


def compute_period_loads(
    employees: DataFrame,
    bookings: DataFrame,
    periods: Sequence[Period],
    settings: PlanSettings,
) -> DataFrame:
    """Compute the workload per person and period in a single aggregation.

    Includes everyone in ``employees`` or ``bookings``, even if idle. Employees with the same name
    are treated as one person, assigned to whichever of their departments sorts first.
    """

    def aggregate_load(period: Period) -> Column:
        workdays = _workdays_in_period(period)
        return F.struct(
            F.lit(period.first_day).alias("period_start"),
            F.count_if(workdays > 0).alias("bookings"),
            F.count_if((workdays > 0) & F.col("estimate").isNull()).alias(
                "unestimated"
            ),
            total(F.col("estimate") * workdays).alias("booked_hours"),
            F.lit(settings.hours_offered(period)).alias("available_hours"),
        )

    return (
        union_all([employees.select("user_name", "department"), bookings])
        .filter(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(
            F.min("department").alias("department"),
            F.array(*map(aggregate_load, periods)).alias("loads"),
        )
        .select("user_name", "department", F.inline("loads"))
    )


def compute_person_load(
    employees: DataFrame, bookings: DataFrame, settings: PlanSettings
) -> DataFrame:
    """Compute each person's booked hours and utilization for the planning period."""
    return compute_period_loads(
        employees, bookings, [settings.period], settings
    ).select(
        "user_name",
        "bookings",
        "unestimated",
        "booked_hours",
        F.try_divide("booked_hours", "available_hours").alias("utilization"),
    )


def compute_department_outlook(
    employees: DataFrame, bookings: DataFrame, settings: PlanSettings
) -> DataFrame:
    """Compute headcount, available hours and booked hours per department and upcoming period."""
    return (
        compute_period_loads(employees, bookings, settings.horizon, settings)
        .groupBy("department", "period_start")
        .agg(
            F.count("*").alias("people"),
            F.sum("available_hours").alias("available_hours"),
            F.sum("booked_hours").alias("booked_hours"),
        )
    )


def compute_project_outlook(
    projects: DataFrame, bookings: DataFrame, entries: DataFrame, settings: PlanSettings
) -> DataFrame:
    """Compute each project's ``logged_hours`` to date and ``booked_hours`` within the horizon."""
    upcoming_bookings = split_by_period(bookings, [settings.whole_horizon]).filter(
        F.col("workdays") > 0
    )
    booked_totals = upcoming_bookings.groupBy("project_number").agg(
        F.count("*").alias("bookings"),
        F.count_if(F.col("estimate").isNull()).alias("unestimated"),
        F.sum("expected_hours").alias("booked_hours"),
    )
    logged_totals = entries.groupBy(
        clean_project_number("project_number").alias("project_number")
    ).agg(F.sum(hours_or_zero()).alias("logged_hours"))
    return (
        projects.select("project_number")
        .join(logged_totals, "project_number", "left")
        .join(booked_totals, "project_number", "left")
        .fillna(0)
    )


def find_overbooked_intervals(bookings: DataFrame, settings: PlanSettings) -> DataFrame:
    """Find consecutive workdays in the horizon where a person's load exceeds ``hours_per_day``."""
    first_workday = workday_number(F.col("first_day"))
    overbooked_days = (
        split_by_period(bookings, [settings.whole_horizon])
        .filter((F.col("workdays") > 0) & F.col("estimate").isNotNull())
        .withColumn(
            "day",
            F.explode(F.sequence(first_workday, first_workday + F.col("workdays") - 1)),
        )
        .groupBy("user_name", "day")
        .agg(F.sum("estimate").alias("load"))
        .filter(F.round("load", 6) > settings.hours_per_day)
    )
    # Gaps and islands. The window is bounded: each person has at most one row per horizon day.
    island_id = F.col("day") - F.row_number().over(
        Window.partitionBy("user_name").orderBy("day")
    )
    return (
        overbooked_days.withColumn("run", island_id)
        .groupBy("user_name", "run")
        .agg(
            workday_of_number(F.min("day")).alias("from_day"),
            workday_of_number(F.max("day")).alias("to_day"),
            F.count("*").alias("workdays"),
            F.max("load").alias("peak_hours"),
            F.sum("load").alias("booked_hours"),
        )
        .drop("run")
    )


def find_overlaps(bookings: DataFrame, period: Period) -> DataFrame:
    """Find each person's overlapping booking pairs in the period, with the overlap's date range.

    Two bookings overlap if and only if one starts within the other. Joining start dates to booked
    days therefore matches only overlapping bookings, and salting handles skew from busy people.
    """
    task = F.struct("project_number", "task_key").alias("task")
    period_bookings = split_by_period(bookings, [period])
    intervals = materialize(
        period_bookings.select("user_name", task, "first_day", "last_day")
    )
    booked_days = intervals.select(
        "user_name",
        F.explode(F.sequence("first_day", "last_day")).alias("from_day"),
        F.struct("first_day", "task", "last_day").alias("earlier"),
    )
    start_days = intervals.select(
        "user_name",
        F.col("first_day").alias("from_day"),
        F.struct("first_day", "task", "last_day").alias("later"),
    )
    task_a = F.least("earlier.task", "later.task")
    task_b = F.greatest("earlier.task", "later.task")
    return (
        salted_inner_join(booked_days, start_days, ["user_name", "from_day"])
        .filter(F.col("earlier") < F.col("later"))
        .select(
            "user_name",
            task_a["project_number"].alias("project_a"),
            task_a["task_key"].alias("task_a"),
            task_b["project_number"].alias("project_b"),
            task_b["task_key"].alias("task_b"),
            "from_day",
            F.least("earlier.last_day", "later.last_day").alias("to_day"),
        )
    )
