"""Employee availability: contracted hours minus absences, up to the leaving date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadline.functions.periods import half_month_start
from loadline.operators.joins import union_all


def compute_person_capacity(
    employees: DataFrame,
    work_terms: DataFrame,
    absences: DataFrame,
    first_day: date,
    last_day: date,
    default_hours: float,
) -> DataFrame:
    """Compute contracted, absent and available hours per user name and half-month.

    Employees with the same name are summed. Workdays without contract terms use ``default_hours``.
    For overlapping absences the one with the most hours applies, capped at the day's contracted
    hours.
    """
    named_employees = employees.filter(F.col("user_name").isNotNull()).select(
        "user_name", "employee_key"
    )
    day = F.col("day")
    weekday_hours = F.get("terms.day_hours", F.weekday("day"))
    contracted_hours = (
        F.when(F.col("terms").isNull(), default_hours)
        .when(day > F.col("terms.leaving_date"), 0.0)
        .otherwise(F.greatest(F.nanvl(weekday_hours, F.lit(0.0)), F.lit(0.0)))
    )
    absent_hours = F.least(
        contracted_hours, F.greatest(F.try_element_at("away", day), F.lit(0.0))
    )
    contract_intervals = _build_contract_intervals(
        named_employees.select("employee_key"), work_terms, first_day, last_day
    )
    # Explode to days only after the join, so the daily rows are aggregated without being shuffled.
    absences_by_employee = _aggregate_absence_hours(absences, first_day, last_day).hint(
        "merge"
    )
    hours_by_employee = (
        _explode_workdays(
            contract_intervals.join(absences_by_employee, "employee_key", "left"),
            first_day,
            last_day,
        )
        .groupBy(
            F.col("employee_key").alias("key"),
            half_month_start(day).alias("period_start"),
        )
        .agg(
            F.sum(contracted_hours).alias("contracted"),
            F.sum(absent_hours).alias("absent"),
        )
    )
    return (
        named_employees.distinct()
        .join(hours_by_employee, F.col("employee_key").eqNullSafe(F.col("key")))
        .groupBy("user_name", "period_start")
        .agg(
            F.sum("contracted").alias("contracted_hours"),
            F.sum("absent").alias("absent_hours"),
        )
        .withColumn(
            "available_hours", F.col("contracted_hours") - F.col("absent_hours")
        )
    )


def _build_contract_intervals(
    employee_keys: DataFrame, work_terms: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build each employee's contract validity intervals. ``terms`` is null before any contract."""
    valid_terms = work_terms.dropna(subset=["employee_key", "valid_from"]).select(
        "employee_key",
        F.greatest("valid_from", F.lit(first_day)).alias("first_day"),
        F.struct("valid_from", "terms_id", "leaving_date", "day_hours").alias("terms"),
    )
    # Window partitions are bounded: each key has at most one row per calendar day.
    next_start = F.lead("first_day").over(
        Window.partitionBy("employee_key").orderBy("first_day")
    )
    return (
        union_all(
            [valid_terms, employee_keys.withColumn("first_day", F.lit(first_day))]
        )
        .groupBy("employee_key", "first_day")
        .agg(F.max("terms").alias("terms"))
        .withColumn("last_day", F.coalesce(F.date_sub(next_start, 1), F.lit(last_day)))
    )


def _aggregate_absence_hours(
    absences: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per employee, with ``away`` mapping workdays in range to max absence hours."""
    full_day = F.lit(float("inf"))
    valid_absences = absences.dropna(subset=["employee_key", "first_day", "last_day"])
    return (
        _explode_workdays(valid_absences, first_day, last_day)
        .groupBy("employee_key", "day")
        .agg(
            F.max(F.coalesce(F.nanvl("hours_per_day", full_day), full_day)).alias(
                "hours"
            )
        )
        .groupBy("employee_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("day", "hours"))).alias("away"))
    )


def _explode_workdays(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Clip each row's date range to the given bounds and explode it to one row per work ``day``."""
    start = F.greatest("first_day", F.lit(first_day))
    end = F.least("last_day", F.lit(last_day))
    days = F.when(start <= end, F.sequence(start, end))
    return df.withColumn("day", F.explode(days)).filter(F.weekday("day") < 5)
