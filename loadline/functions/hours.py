"""Logged hours. Exports encode missing hours as null or NaN; zero and negative hours are valid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hours_or_null(column: str = "actual_hours") -> Column:
    """Return the hours, replacing NaN with null."""
    return F.when(~F.isnan(column), F.col(column))


def hours_or_zero(column: str = "actual_hours") -> Column:
    """Return the hours, replacing null and NaN with 0."""
    return F.coalesce(hours_or_null(column), F.lit(0.0))
