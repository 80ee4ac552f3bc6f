"""Reports on task status, schedule slippage, effort and backlog."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.functions.aggregates import total
from loadline.functions.hours import hours_or_zero
from loadline.functions.periods import first_day_of_period, period_number
from loadline.functions.times import time_literal
from loadline.operators.joins import union_all
from loadline.operators.quantiles import build_histogram, quantile
from loadline.plans.capacity import TASK_KEY_COLUMNS, TASK_TIME_COLUMNS

BACKLOG_MEASURES = ("started", "finished", "running", "overdue")


def deduplicate_tasks(tasks: DataFrame) -> DataFrame:
    """Return one row per non-null task key, with the min name, min starts and max planned end."""
    return (
        tasks.filter(F.col("task_key").isNotNull())
        .groupBy(*TASK_KEY_COLUMNS)
        .agg(
            F.min("task_name").alias("task_name"),
            F.min("act_start").alias("act_start"),
            F.min("plan_start").alias("plan_start"),
            F.max("plan_complete").alias("plan_complete"),
        )
    )


def get_latest_completions(completions: DataFrame) -> DataFrame:
    """Return the latest completion time for each task that has one."""
    latest = completions.groupBy(*TASK_KEY_COLUMNS).agg(
        F.max("act_complete").alias("act_complete")
    )
    return latest.filter(F.col("act_complete").isNotNull())


def summarize_tasks(tasks: DataFrame, completions: DataFrame) -> DataFrame:
    """Left join the output of :func:`deduplicate_tasks` to each task's latest completion time."""
    joined = deduplicate_tasks(tasks).join(
        get_latest_completions(completions), list(TASK_KEY_COLUMNS), "left"
    )
    return joined.select(*TASK_KEY_COLUMNS, "task_name", *TASK_TIME_COLUMNS)


def deduplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Return the distinct (task key, user) pairs, excluding pairs with nulls."""
    return assignments.select(*TASK_KEY_COLUMNS, "user_name").dropna().distinct()


def task_status(
    task_summaries: DataFrame, assignments: DataFrame, as_of: datetime
) -> DataFrame:
    """Add each task's number of ``assignees`` and its ``state`` at ``as_of``."""
    assignee_counts = (
        deduplicate_assignments(assignments)
        .groupBy(*TASK_KEY_COLUMNS)
        .agg(F.count("*").alias("assignees"))
    )
    state = (
        F.when(F.col("act_complete").isNotNull(), "finished")
        .when(F.col("plan_complete") < time_literal(as_of), "overdue")
        .when(F.col("act_start").isNotNull(), "started")
        .otherwise("waiting")
    )
    joined = task_summaries.join(
        assignee_counts, list(TASK_KEY_COLUMNS), "left"
    ).fillna({"assignees": 0})
    return joined.withColumn("state", state)


def delay_in_days() -> Column:
    """Return the calendar days from a task's planned end to its completion; negative if early."""
    return F.datediff("act_complete", "plan_complete")


def compute_slippage(task_summaries: DataFrame) -> DataFrame:
    """Return finished and late task counts and the median and maximum delay, per task name."""
    return (
        build_histogram(task_summaries, ["task_name"], delay_in_days())
        .groupBy("task_name")
        .agg(
            F.max("size").alias("tasks"),
            total(F.when(F.col("value") > 0, F.col("frequency"))).alias("late_tasks"),
            quantile(0.5).alias("median_delay"),
            F.max("value").cast("long").alias("max_delay"),
        )
    )


def sum_hours_per_task(entries: DataFrame) -> DataFrame:
    """Sum the ``hours`` logged on each task across all users."""
    return entries.groupBy(
        F.col("project_number").alias("source_project"), "task_key"
    ).agg(F.sum(hours_or_zero()).alias("hours"))


def compute_effort_to_finish(
    task_summaries: DataFrame, entries: DataFrame
) -> DataFrame:
    """Summarize total hours per finished task by task name, excluding tasks with no entries."""
    finished_tasks = task_summaries.filter(F.col("act_complete").isNotNull())
    task_hours = finished_tasks.join(
        sum_hours_per_task(entries), list(TASK_KEY_COLUMNS)
    )
    return (
        build_histogram(task_hours, ["task_name"], F.col("hours"))
        .groupBy("task_name")
        .agg(
            F.max("size").alias("tasks"),
            F.max("mean").alias("mean_hours"),
            quantile(0.5).alias("median_hours"),
            F.max("value").alias("max_hours"),
        )
    )


def compute_backlog(
    task_summaries: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count tasks started and finished in each half-month, and running and overdue at its end.

    Returns a row for every half-month from the one containing ``first_day`` to the one containing
    ``last_day``. A task counts towards each measure over one interval of half-months. Identical
    intervals are aggregated first, so only distinct intervals, not tasks, are exploded into periods.
    """
    first_period = period_number(F.lit(first_day))
    stop_period = period_number(F.lit(last_day)) + 1
    started, due, finished = (
        period_number(F.col(column))
        for column in ("act_start", "plan_complete", "act_complete")
    )
    bounds = [
        (started, started + 1),
        (finished, finished + 1),
        (started, finished),
        (due, finished),
    ]
    intervals = [
        F.struct(
            F.lit(measure).alias("measure"), start.alias("since"), stop.alias("until")
        )
        for measure, (start, stop) in zip(BACKLOG_MEASURES, bounds)
    ]
    interval_counts = (
        task_summaries.select(F.inline(F.array(*intervals)))
        .filter(F.col("since").isNotNull())
        .withColumns(
            {
                "since": F.greatest("since", first_period),
                "until": F.least("until", stop_period),
            }
        )
        .groupBy("measure", "since", "until")
        .count()
    )
    calendar = task_summaries.sparkSession.range(1).select(
        first_period.alias("since"), stop_period.alias("until")
    )
    return (
        union_all([interval_counts, calendar])
        .filter(F.col("since") < F.col("until"))
        .withColumn("period", F.explode(F.sequence("since", F.col("until") - 1)))
        .groupBy(first_day_of_period(F.col("period")).alias("period_start"))
        .agg(
            *(
                total(F.when(F.col("measure") == measure, F.col("count"))).alias(
                    measure
                )
                for measure in BACKLOG_MEASURES
            )
        )
    )
