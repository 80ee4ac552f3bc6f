"""Staffing jobs that read from a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline import stages
from loadline.effort.jobs import (
    estimates_as_of_runs,
    named_time_entries,
    user_task_estimates,
)
from loadline.plans.capacity import with_estimates
from loadline.plans.runs import collect_run_settings
from loadline.settings import EXPORT_TIME_SETTINGS, PlanSettings
from loadline.sources.tables import Tables
from loadline.staffing import (
    availability,
    bookings,
    candidates,
    colleagues,
    hindsight,
    leveling,
)


def open_bookings(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Build one booking per person and incomplete task in the plan, with its expected hours."""
    assigned_tasks = _load_assigned_tasks(Tables(spark, data_dir), settings)
    return bookings.open_bookings(
        with_estimates(assigned_tasks, user_task_estimates(spark, data_dir))
    )


def person_period_load(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Compare each person's booked and available hours in the period."""
    employees = Tables(spark, data_dir)["employees"]
    return bookings.compute_person_load(
        employees, open_bookings(spark, data_dir, settings), settings
    )


def person_capacity(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = EXPORT_TIME_SETTINGS,
    years: int = 3,
) -> DataFrame:
    """Compute capacity per person and half-month for ``years`` years, ending with the run year."""
    tables = Tables(spark, data_dir)
    year = settings.as_of.year
    inputs = tables["employees"], tables["work_terms"], tables["absences"]
    date_range = date(year - years + 1, 1, 1), date(year, 12, 31)
    return availability.compute_person_capacity(
        *inputs, *date_range, settings.hours_per_day
    )


def plan_vs_actual(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Replay each planning run and compare planned with logged hours per person."""
    tables = Tables(spark, data_dir)
    runs = collect_run_settings(tables["plan_runs"], settings)
    earliest_cutoff_run = min(
        runs.values(), key=lambda run: run.cutoff, default=settings
    )
    run_bookings = hindsight.build_bookings_per_run(
        stages.load_recent_projects(tables, earliest_cutoff_run),
        stages.load_planned_tasks(tables, earliest_cutoff_run),
        stages.load_completions(tables),
        tables["task_assignments"],
        estimates_as_of_runs(spark, data_dir),
        runs,
    )
    return hindsight.compare_plan_to_actual(
        run_bookings, named_time_entries(spark, data_dir), runs
    )


def department_outlook(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Compare each department's booked and available hours over the upcoming periods."""
    employees = Tables(spark, data_dir)["employees"]
    bookings_df = open_bookings(spark, data_dir, settings)
    return bookings.compute_department_outlook(employees, bookings_df, settings)


def project_outlook(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Report each recent project's logged hours and its booked hours for the upcoming periods."""
    tables = Tables(spark, data_dir)
    projects = stages.load_recent_projects(tables, settings)
    bookings_df = open_bookings(spark, data_dir, settings)
    return bookings.compute_project_outlook(
        projects, bookings_df, tables["time_entries"], settings
    )


def overbooked_stretches(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Find intervals of upcoming workdays on which a person is booked beyond daily capacity."""
    return bookings.find_overbooked_intervals(
        open_bookings(spark, data_dir, settings), settings
    )


def booking_overlaps(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """List pairs of tasks that are assigned to the same person and overlap within the period."""
    assigned_tasks = _load_assigned_tasks(Tables(spark, data_dir), settings)
    bookings_df = bookings.open_bookings(
        assigned_tasks.withColumn("estimate", F.lit(None).cast("double"))
    )
    return bookings.find_overlaps(bookings_df, settings.period)


def level_workload(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Reassign and shift booked hours so that no one exceeds their capacity in any period."""
    tables = Tables(spark, data_dir)
    active_people = leveling.get_active_people(tables["timesheets"], settings.as_of)
    bookings_df = open_bookings(spark, data_dir, settings)
    return leveling.level_bookings(
        tables["employees"], active_people, bookings_df, settings
    )


def staffing_candidates(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Return the three most experienced project members for each unstaffed task in the period."""
    tables = Tables(spark, data_dir)
    tasks = stages.load_planned_tasks(tables, settings)
    assignments = tables["task_assignments"]
    slots = candidates.find_open_slots(
        tasks, stages.load_completions(tables), assignments, settings.period
    )
    return candidates.rank_candidates(
        slots, assignments, stages.load_daily_sums(tables)
    )


def assign_open_tasks(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Propose one candidate for each unstaffed task, with at most one new task per person."""
    return candidates.assign_candidates(staffing_candidates(spark, data_dir, settings))


def staffing_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the staff into pools that share no tasks with each other."""
    return colleagues.find_staffing_pools(Tables(spark, data_dir)["task_assignments"])


def similar_colleagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five possible substitutes for each person, ranked by similarity of task mix."""
    return colleagues.find_similar_colleagues(
        stages.load_daily_sums(Tables(spark, data_dir))
    )


def key_person_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most experienced person's share of the days worked on each task name."""
    return colleagues.find_key_people(stages.load_daily_sums(Tables(spark, data_dir)))


def _load_assigned_tasks(tables: Tables, settings: PlanSettings) -> DataFrame:
    tasks = stages.load_planned_tasks(tables, settings)
    return bookings.get_assigned_tasks(
        tasks, stages.load_completions(tables), tables["task_assignments"]
    )
