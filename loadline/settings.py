"""Configuration for a planning run."""

from __future__ import annotations

import calendar
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

# Default as-of time for jobs over a stored export, fixed so that runs are reproducible.
EXPORT_TIME = datetime(2024, 3, 10)

# Models and backtests train on data before this time and are evaluated on data after it.
DEFAULT_HOLDOUT_START = datetime(2024, 1, 1)

# Matches the names of tasks performed by the client, which use none of the firm's capacity.
CLIENT_TASK_PATTERN = "[Cc}]lient"

# The second half of a month begins on this day.
MID_MONTH = 15

# Hardcoded so that period labels are locale-independent.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


@dataclass(frozen=True)
class Period:
    """A planning period, inclusive of the entire day on which ``end`` falls."""

    start: datetime
    end: datetime

    @classmethod
    def containing(cls, day: date) -> Period:
        """Return the half-month containing ``day``, with both bounds at midnight."""
        if day.day < MID_MONTH:
            first, last = 1, MID_MONTH - 1
        else:
            first = MID_MONTH
            last = calendar.monthrange(day.year, day.month)[1]
        return cls(
            datetime(day.year, day.month, first), datetime(day.year, day.month, last)
        )

    @classmethod
    def after(cls, day: date) -> Period:
        """Return the half-month after the one containing ``day``."""
        return cls.containing(cls.containing(day).end + timedelta(days=1))

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return self.end.date()

    @property
    def workdays(self) -> int:
        """The number of weekdays (Monday to Friday) in the period."""
        weeks, extra_days = divmod(max((self.last_day - self.first_day).days + 1, 0), 7)
        return 5 * weeks + sum(
            (self.start.weekday() + n) % 7 < 5 for n in range(extra_days)
        )

    @property
    def label(self) -> str:
        """``Early March 2024``, ``Late March 2024`` or, for any other start, ``On 07March2024``."""
        month = MONTH_NAMES[self.start.month - 1]
        year = f"{self.start.year:04d}"
        prefix = {1: "Early", MID_MONTH: "Late"}.get(self.start.day)
        return (
            f"{prefix} {month} {year}"
            if prefix
            else f"On {self.start.day:02d}{month}{year}"
        )


@dataclass(frozen=True)
class PlanSettings:
    """User-configurable settings for a planning run.

    Attributes:
        as_of: Timezone-naive reference time for the run. Defaults to now.
        lookback_days: Projects whose first task starts within this many days are planned.
        given_start, given_end: Custom period bounds, used only if both are set.
        client_task_pattern: Regular expression matching task names to exclude from the plan.
        hours_per_day: Capacity in hours per person per workday.
        period_hours: Capacity in hours per person for the period. Defaults to workdays times
            ``hours_per_day``.
        horizon_periods: Number of periods covered by the outlook jobs.
    """

    as_of: datetime = field(default_factory=datetime.now)
    lookback_days: int = 365
    given_start: datetime | None = None
    given_end: datetime | None = None
    client_task_pattern: str = CLIENT_TASK_PATTERN
    hours_per_day: float = 8.0
    period_hours: float | None = None
    horizon_periods: int = 6

    def __post_init__(self) -> None:
        if any(
            ts and ts.tzinfo for ts in (self.as_of, self.given_start, self.given_end)
        ):
            raise ValueError("times are wall-clock times and must not carry a zone")
        if self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")
        if self.hours_per_day <= 0 or self.horizon_periods <= 0:
            raise ValueError("hours_per_day and horizon_periods must be positive")

    @property
    def cutoff(self) -> datetime:
        """The exclusive lower bound on a recent project's first task start."""
        return self.as_of - timedelta(days=self.lookback_days)

    @property
    def period(self) -> Period:
        """The planning period: the custom period if set, otherwise the next half-month."""
        if self.given_start and self.given_end:
            return Period(self.given_start, self.given_end)
        return Period.after(self.as_of)

    @property
    def horizon(self) -> list[Period]:
        """The planning period, followed by periods that each end on a half-month boundary."""
        periods = [self.period]
        while len(periods) < self.horizon_periods:
            start = datetime.fromordinal(periods[-1].end.toordinal() + 1)
            periods.append(Period(start, Period.containing(start).end))
        return periods

    @property
    def whole_horizon(self) -> Period:
        """A single period spanning the entire horizon."""
        return Period(self.period.start, self.horizon[-1].end)

    def hours_offered(self, period: Period) -> float:
        """Return one person's capacity in hours for ``period``."""
        if period == self.period and self.period_hours is not None:
            return float(self.period_hours)
        return float(period.workdays * self.hours_per_day)


EXPORT_TIME_SETTINGS = PlanSettings(as_of=EXPORT_TIME)
