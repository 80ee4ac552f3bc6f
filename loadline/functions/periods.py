"""Closed-form planning calendar expressions for half-month periods and workdays."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadline.settings import MID_MONTH, Period

_EPOCH_MONDAY = date(1970, 1, 5)


def period_number(day: Column) -> Column:
    """Return the sequential index of the half-month containing ``day``."""
    second_half = (F.dayofmonth(day) >= MID_MONTH).cast("int")
    return F.year(day) * 24 + (F.month(day) - 1) * 2 + second_half


def first_day_of_period(index: Column) -> Column:
    """Return the first day of the half-month with the given :func:`period_number`."""
    year = F.floor(index / 24)
    month = F.floor(F.pmod(index, 24) / 2) + 1
    return F.make_date(year, month, F.when(index % 2 == 0, 1).otherwise(MID_MONTH))


def half_month_start(day: Column) -> Column:
    """Return the first day of the half-month containing ``day``."""
    return first_day_of_period(period_number(day))


def period_label(start: Column) -> Column:
    """``Early March 2024``, ``Late March 2024`` or, for any other start, ``On 07March2024``."""
    day = start.cast("date")
    return (
        F.when(F.dayofmonth(day) == 1, F.date_format(day, "'Early' MMMM yyyy"))
        .when(F.dayofmonth(day) == MID_MONTH, F.date_format(day, "'Late' MMMM yyyy"))
        .otherwise(F.date_format(day, "'On' ddMMMMyyyy"))
    )


def is_in_period(timestamp: Column, period: Period) -> Column:
    """Check whether ``timestamp`` falls within the period, including its last day."""
    return timestamp.cast("date").between(period.first_day, period.last_day)


def explode_periods(periods: Sequence[Period]) -> Column:
    """Explode each row into one row per period, adding ``period_start`` and ``period_end``."""
    bounds = [
        F.struct(
            F.lit(period.first_day).alias("period_start"),
            F.lit(period.last_day).alias("period_end"),
        )
        for period in periods
    ]
    return F.inline(F.array(*bounds))


def week_number(day: Column) -> Column:
    """Return the sequential index of the Monday-to-Sunday week containing ``day``."""
    return F.floor(F.datediff(day, F.lit(_EPOCH_MONDAY)) / 7)


def monday_of_week(index: Column) -> Column:
    """Return the Monday of the week with the given :func:`week_number`."""
    return F.date_add(F.lit(_EPOCH_MONDAY), (index * 7).cast("int"))


def workday_number(day: Column) -> Column:
    """Return the sequential workday index of ``day``. Weekends map to the following Monday."""
    return week_number(day) * 5 + F.least(F.weekday(day), F.lit(5))


def workday_of_number(index: Column) -> Column:
    """Return the date of the workday with the given :func:`workday_number`."""
    return F.date_add(monday_of_week(F.floor(index / 5)), F.pmod(index, 5).cast("int"))


def workdays_between(first_day: Column, last_day: Column) -> Column:
    """Count workdays (Monday to Friday) in an inclusive date range; 0 if the range is reversed."""
    num_workdays = workday_number(F.date_add(last_day, 1)) - workday_number(first_day)
    return F.greatest(num_workdays, F.lit(0))
