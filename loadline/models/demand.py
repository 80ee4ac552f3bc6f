"""Forecast demand in hours for each service and half-month period.

Periods have 10 to 13 workdays, so the model uses hours per workday. It fits a linear trend to all
periods since a service's first time entry, giving recent periods more weight. The trend is damped
over the forecast horizon.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.functions.aggregates import deterministic_sum
from loadline.functions.hours import hours_or_zero
from loadline.functions.periods import (
    first_day_of_period,
    period_number,
    workdays_between,
)

WEIGHT_DECAY = 0.85
SLOPE_DAMPING = 0.8


def forecast_demand(
    entries: DataFrame, holdout_start: datetime, periods: int = 4
) -> DataFrame:
    """Return ``forecast_hours`` and ``actual_hours`` for each service and half-month period.

    The forecast starts at the period containing ``holdout_start`` and is trained only on earlier
    periods. Services with no entries in those periods are omitted.
    """
    start_period = period_number(F.lit(holdout_start.date()))
    step, hours = F.col("step"), F.col("hours")

    def count_workdays(offset: Column) -> Column:
        last_day = F.date_sub(first_day_of_period(start_period + offset + 1), 1)
        return workdays_between(first_day_of_period(start_period + offset), last_day)

    def weighted_moment(power: int) -> Column:
        train_steps = F.sequence("first_step", F.lit(-1))
        return F.aggregate(
            train_steps, F.lit(0.0), lambda acc, n: acc + WEIGHT_DECAY**-n * n**power
        )

    # Weighted least squares is linear in the data, so missing periods count as 0.
    weight = F.when(step < 0, F.pow(WEIGHT_DECAY, -step))
    weighted_rate = weight * hours / count_workdays(step)

    service_stats = (
        entries.filter(
            F.col("service_code").isNotNull() & F.col("work_date").isNotNull()
        )
        .groupBy(
            "service_code",
            (period_number(F.col("work_date")) - start_period).alias("step"),
        )
        .agg(F.sum(hours_or_zero()).alias("hours"))
        .groupBy("service_code")
        .agg(
            F.min(step).alias("first_step"),
            deterministic_sum(weighted_rate).alias("rates"),
            deterministic_sum(weighted_rate * step).alias("moment"),
            F.array(*(F.sum(F.when(step == n, hours)) for n in range(periods))).alias(
                "actuals"
            ),
        )
    )
    damped_steps = (
        SLOPE_DAMPING * (1 - F.pow(SLOPE_DAMPING, step + 1)) / (1 - SLOPE_DAMPING)
    )
    total_weight = weighted_moment(0)
    mean_step = weighted_moment(1) / weighted_moment(0)
    sum_of_squares = weighted_moment(2) - total_weight * mean_step**2
    slope = F.when(
        F.col("first_step") < -1,
        (F.col("moment") - mean_step * F.col("rates")) / sum_of_squares,
    )
    rate = F.col("rates") / total_weight + slope.otherwise(0.0) * (
        -1 - mean_step + damped_steps
    )
    return (
        service_stats.filter(F.col("first_step") < 0)
        .select("*", F.posexplode("actuals").alias("step", "hours"))
        .select(
            "service_code",
            first_day_of_period(start_period + step).alias("period_start"),
            F.coalesce(hours, F.lit(0.0)).alias("actual_hours"),
            F.greatest(rate * count_workdays(step), F.lit(0.0)).alias("forecast_hours"),
        )
    )
