"""Normalization of project numbers and task names, and hash fingerprints for long strings."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_project_number(number: Column | str) -> Column:
    """Strip a single trailing ``.0`` left by a float conversion."""
    return F.regexp_replace(number, r"\.0\z", "")


def fold_name(name: Column | str) -> Column:
    """Normalize a name: lowercase ASCII letters, collapse repeated spaces and trim."""
    lowercased = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, " +", " "))


def name_feature(name: Column | str) -> Column:
    """Return the normalized name as a model feature, mapping null to an empty string."""
    return F.coalesce(fold_name(name), F.lit(""))


def task_kind(name: Column | str) -> Column:
    """Return the first normalized word, e.g. ``layout`` for ``Layout R2`` or ``Layout for Acme``."""
    return F.substring_index(name_feature(name), " ", 1)


def fingerprint(*columns: Column | str) -> tuple[Column, Column]:
    """Fingerprint non-null string columns as a pair of 64-bit hashes.

    Even with a trillion distinct values, the probability of any collision is below 1 in 10^14.
    """
    return F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)
