from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise
from operator import itemgetter

import pytest

from loadline import PlanSettings
from loadline.definitions import build_query
from loadline.plans import jobs as plans
from loadline.staffing import jobs
from loadline.staffing.leveling import level_bookings
from tests import brute_force
from tests.support import assert_same_rows, at, create_df, collect_rows, run_sql

BOOKINGS_SCHEMA = """
    project_number string, task_key string, user_name string, first_day date, last_day date,
    estimate double"""
MARCH, APRIL = date(2024, 3, 15), date(2024, 4, 1)
OUTSIDE_HORIZON_FILTER = "action IN ('elapsed', 'beyond_horizon')"


@pytest.fixture(params=["medium_data", "edge_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(query_name, data_dir, columns="*"):
    return collect_rows(
        run_sql(f"SELECT {columns} FROM ({build_query(query_name)})", data_dir)
    )


def test_leveling_keeps_then_reassigns_then_shifts_then_defers(spark):
    employees = [
        (None, "ana", "Design"),
        (None, "ben", "Design"),
        (None, "idle", "Video"),
    ]
    bookings = [
        ("p", "urgent", "ana", MARCH, date(2024, 3, 28), 8.0),
        ("p", "later", "ana", MARCH, date(2024, 3, 29), 12.0),
        ("p", "own", "ben", MARCH, date(2024, 3, 29), 6.0),
        ("p", "unknown", "ben", MARCH, MARCH, None),
        ("p", "weekend", "ben", date(2024, 3, 16), date(2024, 3, 17), 5.0),
        ("p", "overdue", "ben", date(2024, 3, 13), date(2024, 3, 14), 3.0),
        ("p", "distant", "ben", date(2024, 4, 13), date(2024, 4, 19), 2.0),
    ]
    settings = PlanSettings(at("2024-03-10"), horizon_periods=2)
    employees_df = create_df(
        spark, "employees", [*employees, (None, "has left", "Design")]
    )
    active_users_df = create_df(spark, "employees", employees).select("user_name")
    leveled_df = level_bookings(
        employees_df,
        active_users_df,
        create_df(spark, BOOKINGS_SCHEMA, bookings),
        settings,
    )
    assert_same_rows(
        leveled_df.select("task_key", "user_name", "period_start", "hours", "action"),
        [
            ("urgent", "ana", MARCH, 80.0, "kept"),
            ("later", "ana", MARCH, 8.0, "kept"),
            ("later", "ben", MARCH, 22.0, "reassigned"),
            ("later", "ana", APRIL, 80.0, "shifted"),
            ("later", "ana", None, 22.0, "deferred"),
            ("own", "ben", MARCH, 66.0, "kept"),
            ("unknown", "ben", MARCH, None, "unestimated"),
            ("overdue", "ben", None, 6.0, "elapsed"),
            ("distant", "ben", None, 10.0, "beyond_horizon"),
        ],
    )


def test_leveling_respects_capacity_and_preserves_total_hours(spark, as_on_a_cluster):
    rng = random.Random(3)
    settings = PlanSettings(at("2024-03-10"))
    departments = {
        f"p{n}": rng.choice(["Design", "Design", "Video", None]) for n in range(12)
    }
    # The first booking exceeds the combined capacity of all employees in the last period.
    bookings = [("p", "huge", "p1", date(2024, 6, 14), date(2024, 6, 14), 1000.0)]
    for n in range(130):
        first_day = MARCH + timedelta(rng.randrange(-20, 70))
        user = rng.choice(["p0", *rng.choices(list(departments), k=2)])
        last_day = first_day + timedelta(rng.randrange(25))
        bookings.append(("p", f"t{n}", user, first_day, last_day, rng.uniform(-0.5, 6)))
    employees_df = create_df(
        spark, "employees", [(None, *employee) for employee in departments.items()]
    )
    active_users_df = employees_df.select("user_name")
    leveled_df = level_bookings(
        employees_df,
        active_users_df,
        create_df(spark, BOOKINGS_SCHEMA, bookings),
        settings,
    )
    in_horizon_rows = leveled_df.filter(f"NOT {OUTSIDE_HORIZON_FILTER}").collect()
    assert {row.action for row in in_horizon_rows} == {
        "kept",
        "reassigned",
        "shifted",
        "deferred",
    }

    required_hours = Counter()
    allocated_hours = Counter()
    workload = Counter()
    for _, task, _, first_day, last_day, estimate in bookings:
        days = [
            first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
        ]
        for period in settings.horizon:
            workdays = [
                d
                for d in days
                if period.first_day <= d <= period.last_day and d.weekday() < 5
            ]
            required_hours[task, period.first_day] = (
                math.ceil(4 * max(estimate, 0) * len(workdays)) / 4
            )
    for row in in_horizon_rows:
        allocated_hours[row.task_key, row.planned_period] += row.hours
        workload[row.user_name, row.period_start] += row.hours
    assert allocated_hours == required_hours

    capacity = {
        period.first_day: settings.hours_offered(period) for period in settings.horizon
    }
    spare_hours = {
        (u, start): capacity[start] - workload[u, start]
        for u in departments
        for start in capacity
    }
    assert min(spare_hours.values()) == 0
    for row in in_horizon_rows:
        booked_dept = departments[row.booked_to]
        colleagues = [
            u for u, dept in departments.items() if booked_dept and dept == booked_dept
        ]
        if row.action == "reassigned":
            assert (
                row.user_name in colleagues
                and spare_hours[row.booked_to, row.planned_period] == 0
            )
        elif row.action != "kept":
            allocated_period = row.period_start or date.max
            skipped_periods = [
                start
                for start in capacity
                if row.planned_period <= start < allocated_period
            ]
            assert skipped_periods and not any(
                spare_hours[row.booked_to, start] for start in skipped_periods
            )
            assert not any(
                spare_hours[colleague, row.planned_period] for colleague in colleagues
            )


def test_leveled_plan_covers_all_bookings_within_period_capacity(spark, data_dir):
    booked_hours = Counter()
    allocated_hours = Counter()
    workload = Counter()
    columns = "project_number, task_key, user_name, period_start, estimate"
    for *booking_key, estimate in run_reference_sql("booked_days", data_dir, columns):
        booked_hours[tuple(booking_key)] += max(estimate or 0, 0)
    leveled_df = jobs.level_workload(spark, data_dir)
    for *booking_key, user, period, hours, _ in collect_rows(
        leveled_df.filter(f"NOT {OUTSIDE_HORIZON_FILTER}")
    ):
        allocated_hours[tuple(booking_key)] += hours or 0
        workload[user, period] += hours or 0
    assert allocated_hours.keys() == booked_hours.keys()
    assert all(
        -1e-6 < allocated_hours[key] - booked_hours[key] < 0.25 for key in booked_hours
    )
    workdays = Counter(
        start
        for (start,) in run_reference_sql("coming_workdays", data_dir, "period_start")
    )
    assert all(
        hours <= 8 * workdays[period]
        for (_, period), hours in workload.items()
        if period
    )

    totals_df = leveled_df.groupBy("project_number", "task_key", "booked_to").sum(
        "hours"
    )
    total_hours = {
        tuple(booking_key): hours or 0
        for *booking_key, hours in collect_rows(totals_df)
    }
    columns = (
        "project_number, task_key, user_name, workdays, greatest(expected_hours, 0)"
    )
    for *booking_key, days, hours in run_reference_sql(
        "open_bookings", data_dir, columns
    ):
        # A booking is split into at most eight parts, each rounded up to a quarter hour.
        assert not days or -1e-6 < total_hours[tuple(booking_key)] - hours < 8 * 0.25


def test_open_tasks_are_assigned_greedily_by_experience(spark, data_dir):
    columns = "project_number, task_key, user_name, experience"
    candidates = sorted(
        run_reference_sql("staffing_candidates", data_dir, columns),
        key=lambda c: (-c[3], c),
    )
    matches = {
        c[:2]: c
        for c in brute_force.greedy_match(candidates, itemgetter(0, 1), itemgetter(2))
    }
    expected = {matches.get(c[:2], (*c[:2], None, None)) for c in candidates}
    assert_same_rows(jobs.assign_open_tasks(spark, data_dir), expected)


def test_staffing_pools_are_connected_components_over_non_null_task_keys(
    spark, data_dir
):
    assignments = collect_rows(
        run_sql("FROM task_assignments WHERE user_name IS NOT NULL", data_dir)
    )
    teams = defaultdict(list)
    for task, project, user in assignments:
        teams[project, task].append(user)
    keyed_teams = [team for (_, task), team in teams.items() if task is not None]
    edges = [edge for team in keyed_teams for edge in pairwise(team)]
    pools = brute_force.connected_components({user for *_, user in assignments}, edges)
    expected = [(user, min(pool), len(pool)) for user, pool in pools.items()]
    assert_same_rows(jobs.staffing_pools(spark, data_dir), expected)


def test_similar_colleagues_have_high_recall_against_brute_force(spark, data_dir):
    daily_hours = run_reference_sql(
        "daily_task_hours", data_dir, "user_name, task_name, actual_hours"
    )
    exact_similarities = brute_force.cosine_similarities(
        row for row in daily_hours if row[2] > 0
    )
    actual = collect_rows(jobs.similar_colleagues(spark, data_dir))
    assert brute_force.neighbour_recall(actual, exact_similarities, 5) > 0.99


def test_fuzzy_match_selects_closest_task_name_in_user_history(spark, data_dir):
    history = defaultdict(dict)
    for user, task_name, estimate, _ in run_reference_sql(
        "user_task_estimates", data_dir
    ):
        history[user][task_name] = estimate
    expected = []
    for user, task_name in set(
        run_reference_sql("capacity_plan", data_dir, "user_name, task_name")
    ):
        if task_name is not None and history[user] and task_name not in history[user]:
            distance, match = min(
                (
                    brute_force.edit_distance(
                        brute_force.normalize_name(task_name),
                        brute_force.normalize_name(candidate),
                    ),
                    candidate,
                )
                for candidate in history[user]
            )
            if distance <= 2:
                expected.append(
                    (user, task_name, match, distance, history[user][match])
                )
    assert expected
    assert_same_rows(plans.near_name_estimates(spark, data_dir), expected)
