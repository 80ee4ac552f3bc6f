"""Null-safe and deterministic sum aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def deterministic_sum(value: Column) -> Column:
    """Sum ``value`` as a decimal with scale 9, so the result is independent of row order."""
    return total(value.try_cast("decimal(28,9)")).cast("double")
