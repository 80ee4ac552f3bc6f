"""Reports on logged hours and missing timesheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadline.functions.aggregates import total
from loadline.functions.hours import hours_or_zero
from loadline.functions.periods import (
    first_day_of_period,
    monday_of_week,
    period_label,
    period_number,
    week_number,
)
from loadline.operators.joins import union_all
from loadline.operators.ordering import find_gaps_and_islands

ROLLUP_LEVELS = ("client_name", "campaign_name", "project_number")

# HyperLogLog sketches with 2^13 buckets take at most 8 KB and have a standard error of about 1.1%.
SKETCH_BITS = 13


def rollup_hours(entries: DataFrame) -> DataFrame:
    """Roll up entries, hours and distinct tasks by client, campaign and project, with subtotals.

    ``level`` ranges from 0 (the grand total, present even for empty input) to 3. Entries are
    pre-aggregated to one row per task, so only those rows are replicated for each level.
    """
    task_totals = entries.groupBy(*ROLLUP_LEVELS, "task_key").agg(
        F.count("*").alias("entries"), F.sum(hours_or_zero()).alias("hours")
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(len(ROLLUP_LEVELS))))
    grand_total = entries.sparkSession.range(1).select(F.lit(0).alias("level"))
    grouping_columns = [
        F.when(F.col("level") > depth, F.col(name)).alias(name)
        for depth, name in enumerate(ROLLUP_LEVELS)
    ]
    return (
        union_all([task_totals.withColumn("level", levels), grand_total])
        .groupBy("level", *grouping_columns)
        .agg(
            total("entries").alias("entries"),
            total("hours").alias("hours"),
            F.count_distinct("task_key").alias("tasks"),
        )
    )


def compute_project_burn(entries: DataFrame) -> DataFrame:
    """Sum hours per project and half-month, with the previous period's hours and a running total."""
    # Each window partition has one row per half-month, regardless of the project's entry count.
    project_window = Window.partitionBy("project_number").orderBy("period")
    period_start = first_day_of_period(F.col("period"))
    previous_hours = F.sum("hours").over(project_window.rangeBetween(-1, -1))
    return (
        entries.filter(
            F.col("project_number").isNotNull() & F.col("work_date").isNotNull()
        )
        .groupBy("project_number", period_number(F.col("work_date")).alias("period"))
        .agg(F.sum(hours_or_zero()).alias("hours"))
        .select(
            "project_number",
            period_start.alias("period_start"),
            period_label(period_start).alias("period_label"),
            "hours",
            F.coalesce(previous_hours, F.lit(0.0)).alias("previous_hours"),
            F.sum("hours").over(project_window).alias("running_hours"),
        )
    )


def estimate_client_headcount(user_entries: DataFrame) -> DataFrame:
    """Return approximate distinct counts of people and tasks per client, monthly and all-time.

    The all-time row has a null ``work_month``. It is computed by merging the monthly HyperLogLog
    sketches, so the entries are scanned only once.
    """

    def build_sketch(column: str) -> Column:
        # Hash first: the sketch would skip empty strings, which count as valid names here.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, SKETCH_BITS)

    monthly_sketches = (
        user_entries.filter(
            F.col("client_name").isNotNull() & F.col("work_date").isNotNull()
        )
        .groupBy("client_name", F.trunc("work_date", "month").alias("work_month"))
        .agg(
            F.count("*").alias("entries"),
            build_sketch("user_name").alias("people"),
            build_sketch("task_key").alias("tasks"),
        )
    )
    keys = ["client_name", "work_month"]
    return monthly_sketches.groupingSets([keys, ["client_name"]], *keys).agg(
        F.sum("entries").alias("entries"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("people"),
        F.hll_sketch_estimate(F.hll_union_agg("tasks")).alias("tasks"),
    )


def compare_assigned_to_logged(
    assignments: DataFrame, user_entries: DataFrame
) -> DataFrame:
    """Report whether each user was assigned, logged hours, or both, per project and task."""
    keys = ["project_number", "task_key", "user_name"]
    assigned = assignments.withColumnRenamed("source_project", "project_number")
    tagged_sources = [
        assigned.select(*keys, F.lit(False).alias("is_entry")),
        user_entries.select(
            *keys, F.lit(True).alias("is_entry"), "actual_hours", "work_date"
        ),
    ]
    status = (
        F.when(F.bool_and("is_entry"), "logged_only")
        .when(F.bool_or("is_entry"), "both")
        .otherwise("assigned_only")
    )
    return (
        union_all(tagged_sources)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            status.alias("status"),
            F.count_if("is_entry").alias("entries"),
            F.sum(hours_or_zero()).alias("hours"),
            F.max("work_date").alias("last_work"),
        )
    )


def find_timesheet_gaps(timesheets: DataFrame) -> DataFrame:
    """Return the ranges of consecutive missing weeks between each employee's timesheets."""
    week_ranges = find_gaps_and_islands(
        timesheets, ["employee_key"], week_number(F.col("start_date"))
    )
    return week_ranges.filter(~F.col("held")).select(
        "employee_key",
        monday_of_week(F.col("start")).alias("first_week"),
        monday_of_week(F.col("stop") - 1).alias("last_week"),
        (F.col("stop") - F.col("start")).alias("weeks"),
    )
