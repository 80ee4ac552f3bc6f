"""Backtest past planning runs by comparing planned hours with logged hours."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadline.effort.estimates import ESTIMATE_KEYS
from loadline.functions.aggregates import total
from loadline.functions.hours import hours_or_zero
from loadline.functions.periods import workdays_between
from loadline.functions.text import clean_project_number
from loadline.functions.times import time_literal
from loadline.operators.joins import lookup, union_all
from loadline.plans.capacity import TASK_KEY_COLUMNS
from loadline.settings import PlanSettings
from loadline.staffing import bookings
from loadline.staffing.bookings import BOOKING_KEY_COLUMNS

_RUN_SCHEMA = (
    "run_id bigint, as_of timestamp_ntz, cutoff timestamp_ntz, opens date, closes date"
)


def build_bookings_per_run(
    projects: DataFrame,
    tasks: DataFrame,
    completions: DataFrame,
    assignments: DataFrame,
    estimates: DataFrame,
    runs: Mapping[int, PlanSettings],
) -> DataFrame:
    """Return the open bookings as of each run, with their ``workdays`` in that run's period.

    ``projects`` holds the projects that are recent for any run, and ``estimates`` holds estimates
    per ``run_id``. A task is open for a run unless its earliest completion precedes the run.

    A booking's planned dates and completion time are the same for all runs. They are resolved
    first, so that a booking is replicated only to the runs it applies to.
    """
    earliest_completions = completions.groupBy(*TASK_KEY_COLUMNS).agg(
        F.min("act_complete").alias("act_complete")
    )
    project_starts = projects.select("project_number", "first_task_start")
    assigned_tasks = bookings.get_assigned_tasks(
        tasks, earliest_completions, assignments
    )
    booking_window = Window.partitionBy(*BOOKING_KEY_COLUMNS)
    completed_at = F.col("act_complete")
    time_aggs = {"plan_start": F.min, "plan_complete": F.max, "act_complete": F.min}
    open_tasks = (
        lookup(assigned_tasks, project_starts, ["project_number"], "inner")
        .withColumns(
            {
                name: agg_fn(name).over(booking_window)
                for name, agg_fn in time_aggs.items()
            }
        )
        .select("*", F.inline(_runs_to_array(runs)))
        .filter(F.col("first_task_start") > F.col("cutoff"))
        .withColumn("act_complete", F.when(completed_at < F.col("as_of"), completed_at))
        .filter(
            completed_at.isNull()
            & (_workdays_in_period("plan_start", "plan_complete") > 0)
        )
    )
    estimates_by_run = F.map_from_entries(
        F.collect_list(F.struct("run_id", "estimate"))
    ).alias("by_run")
    joined = lookup(
        open_tasks,
        estimates.groupBy(*ESTIMATE_KEYS).agg(estimates_by_run),
        ESTIMATE_KEYS,
    )
    estimated_tasks = joined.withColumn(
        "estimate", F.try_element_at("by_run", "run_id")
    )
    workdays = _workdays_in_period("first_day", "last_day").alias("workdays")
    run_bookings = bookings.open_bookings(estimated_tasks, "run_id", "opens", "closes")
    return run_bookings.select("run_id", *BOOKING_KEY_COLUMNS, "estimate", workdays)


def compare_plan_to_actual(
    run_bookings: DataFrame, named_entries: DataFrame, runs: Mapping[int, PlanSettings]
) -> DataFrame:
    """Return each person's planned, logged and unplanned hours in each run's period.

    Unplanned hours are logged hours with no matching booking.
    """
    work_date = F.col("work_date").cast("date")
    runs_array = _runs_to_array(runs)
    logged_hours = (
        # Unlike the per-run filter, this one is pushed below the join that adds names to entries.
        named_entries.filter(
            F.exists(runs_array, lambda run: work_date.between(run.opens, run.closes))
        )
        .select("*", F.inline(runs_array))
        .filter(work_date.between(F.col("opens"), F.col("closes")))
        .filter(F.col("user_name").isNotNull())
        .withColumn("project_number", clean_project_number("project_number"))
        .select("run_id", *BOOKING_KEY_COLUMNS, hours_or_zero().alias("hours"))
    )
    is_booked = F.col("workdays").isNotNull()
    return (
        union_all([run_bookings, logged_hours])
        .groupBy("run_id", *BOOKING_KEY_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in ("estimate", "workdays", "hours")))
        .groupBy("run_id", "user_name")
        .agg(
            total(F.col("estimate") * F.col("workdays")).alias("planned_hours"),
            F.count_if(is_booked & F.col("estimate").isNull()).alias("unestimated"),
            total("hours").alias("logged_hours"),
            total(F.when(~is_booked, F.col("hours"))).alias("unplanned_hours"),
        )
    )


def _workdays_in_period(start_col: str, end_col: str) -> Column:
    first_day = F.col(start_col).cast("date")
    last_day = F.col(end_col).cast("date")
    return workdays_between(F.greatest(first_day, "opens"), F.least(last_day, "closes"))


def _runs_to_array(runs: Mapping[int, PlanSettings]) -> Column:
    run_structs = [
        F.struct(
            F.lit(run_id).cast("long"),
            *map(time_literal, (run.as_of, run.cutoff)),
            *map(F.lit, (run.period.first_day, run.period.last_day)),
        )
        for run_id, run in runs.items()
    ]
    return F.array(*run_structs).cast(f"array<struct<{_RUN_SCHEMA}>>")
