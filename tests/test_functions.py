from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from loadline import Period, PlanSettings
from loadline.functions import periods, text, times
from loadline.plans import runs
from tests.support import assert_same_rows, at, create_df


def assert_function_outputs(spark, function, cases, data_type="string"):
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert_same_rows(
        input_df.select("value", function(F.col("value")).alias("out")), cases.items()
    )


def test_wall_clock_parses_local_time_ignoring_utc_offset(spark):
    cases = {
        "2023-03-01": at("2023-03-01"),
        "2023-03-01T23:30:00-05:00": at("2023-03-01 23:30"),
        "2023-03-01 23:30:00Z": at("2023-03-01 23:30"),
        "2023-03-01T23:30:00.5+01:00": at("2023-03-01 23:30:00.5"),
        "2024-02-29T00:00:00.000001": at("2024-02-29 00:00:00.000001"),
        "2024-03-10T02:30:00": at("2024-03-10 02:30"),
        "0001-01-01": at("0001-01-01"),
    }
    assert_function_outputs(spark, times.wall_clock, cases)


def test_wall_clock_returns_null_for_invalid_input(spark):
    # Synthetic dates that are intentionally malformed.
    invalid = [
        None,
        "",
        "TBD",
        "3/1/2023",
        "2023-02-30",
        "2023-3-1",
        "2023-03",
        "0000-01-01",
    ]
    invalid += [
        " 2023-03-01",
        "2023-03-01\n",
        "2023-03-01Z",
        "2023-03-01T10:00",
        "today",
    ]
    invalid += [
        "2023-03-01T24:00:00",
        "2023-03-01T10:00:60",
        "2023-03-01T10:00:00.1234567",
    ]
    invalid += ["2023-03-01T10:00:00+0100", "2023-03-01t10:00:00", "２０２３-03-01"]
    assert_function_outputs(spark, times.wall_clock, dict.fromkeys(invalid))


def test_parses_month_first_dates(spark):
    cases = {"3/1/2023": at("2023-03-01"), "12/31/2023": at("2023-12-31")}
    cases |= dict.fromkeys(
        ["2/30/2023", "13/1/2023", "3/1/23", "3/1/2023 ", "2023-03-01", None]
    )
    assert_function_outputs(spark, times.month_first_time, cases)


def test_event_time_round_trips_across_session_timezone_dst_changes(spark):
    timestamps = [
        "2024-03-10 02:30:00.000001",
        "2023-11-05 01:30",
        "1969-12-31 23:59:59.999999",
    ]
    cases = {at(ts): at(ts) for ts in [*timestamps, "9999-12-31 23:59:59.999999"]}
    assert_function_outputs(
        spark,
        lambda t: times.from_event_time(times.to_event_time(t)),
        cases,
        "timestamp_ntz",
    )


def test_only_one_trailing_point_zero_is_removed(spark):
    cases = {
        "1005.0": "1005",
        "7.0.0": "7.0",
        "12.05": "12.05",
        "2010": "2010",
        "007": "007",
    }
    assert_function_outputs(
        spark, text.clean_project_number, {**cases, "5.0\n": "5.0\n", None: None}
    )


def test_name_normalization_affects_only_ascii_letters_and_spaces(spark):
    cases = {
        "  Page   BUILD ": "page build",
        "É\tA\xa0": "É\ta\xa0",
        "   ": "",
        None: None,
    }
    assert_function_outputs(spark, text.fold_name, cases)


@pytest.mark.parametrize(
    ("as_of", "start", "end", "label"),
    [
        ("2024-02-14 23:59", "2024-02-15", "2024-02-29", "Late February 2024"),
        ("2023-02-01", "2023-02-15", "2023-02-28", "Late February 2023"),
        ("2024-01-31", "2024-02-01", "2024-02-14", "Early February 2024"),
        ("2023-12-15", "2024-01-01", "2024-01-14", "Early January 2024"),
    ],
)
def test_period_defaults_to_next_half_month(as_of, start, end, label):
    period = PlanSettings(as_of=at(as_of)).period
    assert (period, period.label) == (Period(at(start), at(end)), label)


def test_custom_period_requires_both_bounds():
    settings = PlanSettings(given_start=at("2024-03-07"), given_end=at("2024-03-19"))
    assert settings.period.label == "On 07March2024"
    assert settings.horizon[1] == Period(at("2024-03-20"), at("2024-03-31"))
    as_of = at("2024-03-10")
    assert (
        PlanSettings(as_of, given_start=at("2024-03-07")).period
        == PlanSettings(as_of).period
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"as_of": datetime.now(timezone.utc)},
        {"lookback_days": -1},
        {"hours_per_day": 0},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        PlanSettings(**wrong)


def test_planning_periods_match_plan_settings(spark):
    timestamps = [at("2023-01-01 02:30") + timedelta(days=n) for n in range(800)]
    run_rows = [(n, ts, None, None) for n, ts in enumerate(timestamps)]
    run_rows += [(-n, ts, ts, ts) for n, ts in enumerate(timestamps[:40], 1)]
    runs_df = create_df(spark, "plan_runs", run_rows)
    expected = [
        (run_id, s.period.start, s.period.end, s.period.label, s.cutoff)
        for run_id, s in runs.collect_run_settings(runs_df).items()
    ]
    assert_same_rows(runs.build_planning_periods(runs_df, 365), expected)


def test_workdays_match_brute_force_count(spark):
    days = [date(1969, 12, 25) + timedelta(n) for n in range(20)]
    expected = [
        (a, b, sum((a + timedelta(n)).weekday() < 5 for n in range((b - a).days + 1)))
        for a in days
        for b in days
    ]
    ranges_df = create_df(spark, "a date, b date", expected)
    actual = ranges_df.withColumn(
        "workdays", periods.workdays_between(ranges_df.a, ranges_df.b)
    )
    assert_same_rows(actual, expected)
    assert all(
        Period(at(str(a)), at(str(b))).workdays == count for a, b, count in expected
    )
