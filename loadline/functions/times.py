"""Parsing and conversion of wall-clock timestamps (``timestamp_ntz``)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex fragments for the service's datetime format. A time zone is only valid after a time of day.
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"

_LOCAL_DATETIME_PATTERN = rf"\A{_DAY}(?:\z|{_TIME}(?={_ZONE}?\z))"
_MONTH_FIRST_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"

_EPOCH = datetime(1970, 1, 1)


def time_literal(time: datetime) -> Column:
    """``time`` as a ``timestamp_ntz``; a plain literal would pass through the local zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def wall_clock(text: Column | str) -> Column:
    """Parse a datetime string as local time, ignoring its time zone. Invalid input returns null.

    A task planned for 23:30 in New York belongs to that day, not to the next one in UTC.
    """
    return F.regexp_extract(text, _LOCAL_DATETIME_PATTERN, 0).try_cast("timestamp_ntz")


def has_zone(text: Column) -> Column:
    """Check whether a datetime string ends in ``Z`` or a UTC offset."""
    return text.rlike(rf"{_ZONE}\z")


def month_first_time(text: Column) -> Column:
    """Parse an ``M/d/yyyy`` date as a midnight timestamp. Any other input returns null."""
    month, day, year = (
        F.split_part(text, F.lit("/"), F.lit(part)) for part in (1, 2, 3)
    )
    iso_text = F.when(
        text.rlike(_MONTH_FIRST_PATTERN), F.concat_ws("-", year, month, day)
    )
    return iso_text.try_cast("timestamp_ntz")


def to_micros(time: Column) -> Column:
    """Convert a wall-clock timestamp to microseconds since the epoch."""
    seconds = (time - time_literal(_EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp. Inverse of :func:`to_micros`."""
    return time_literal(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros


def to_event_time(time: Column) -> Column:
    """Interpret a wall-clock timestamp as UTC, since watermarks don't accept ``timestamp_ntz``."""
    return F.timestamp_micros(to_micros(time))


def from_event_time(event_time: Column) -> Column:
    """Convert an event time to a wall-clock timestamp. Inverse of :func:`to_event_time`."""
    return from_micros(F.unix_micros(event_time))
