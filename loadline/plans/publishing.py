"""Publish a plan's output tables and keep one snapshot per planning period."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize
from loadline.functions.aggregates import total
from loadline.functions.times import time_literal
from loadline.operators.joins import lookup, union_all
from loadline.plans import capacity, runs
from loadline.session import run_concurrently
from loadline.settings import PlanSettings
from loadline.sinks.destination import Destination

# Output table names that the planners' spreadsheets depend on.
PLAN_TABLE = "data"
WATCH_LIST_TABLE = "unassigned"
VARIABLES_TABLE = "variables"

SUMMARY_SCHEMA = """
    period_start date, period_label string, run_id bigint, plan_rows bigint,
    watched_projects bigint, estimate_total double"""


def build_outputs(
    plan: DataFrame, settings: PlanSettings, run_id: int | None = None
) -> dict[str, DataFrame]:
    """Return the plan, watch list and variables, keyed by output table name."""
    run = runs.build_single_run(plan.sparkSession, settings.period, run_id)
    return {
        PLAN_TABLE: plan,
        WATCH_LIST_TABLE: capacity.watch_list(plan, settings.period),
        VARIABLES_TABLE: runs.build_period_variables(run, settings.period_hours),
    }


def publish_current(
    plan: DataFrame, destination: Destination, settings: PlanSettings
) -> DataFrame:
    """Overwrite only the current plan and watch list, and return the plan as read back."""
    tables = build_outputs(materialize(plan), settings)
    return destination.replace_all(
        {name: tables[name] for name in (PLAN_TABLE, WATCH_LIST_TABLE)}
    )[PLAN_TABLE]


def publish(
    plan: DataFrame, destination: Destination, settings: PlanSettings
) -> dict[str, DataFrame]:
    """Overwrite the current tables from :func:`build_outputs` and their period snapshots.

    Each output is computed once, written to its snapshot and then copied to the current table.
    Returns the current tables.
    """
    tables = build_outputs(
        destination.replace(PLAN_TABLE, plan, settings.period), settings
    )
    other_tables = {name: df for name, df in tables.items() if name != PLAN_TABLE}
    current_plan, current_other_tables = run_concurrently(
        plan.sparkSession,
        [
            partial(destination.replace, PLAN_TABLE, tables[PLAN_TABLE]),
            lambda: destination.replace_all(
                destination.replace_all(other_tables, settings.period)
            ),
        ],
    )
    return {PLAN_TABLE: current_plan, **current_other_tables}


def publish_series(
    base_plan: DataFrame,
    projects: DataFrame,
    settings_by_run: Mapping[int, PlanSettings],
    destination: Destination,
) -> None:
    """Write each run's outputs as its period's snapshot, overwriting any earlier run's.

    Runs differ only in their cutoff, so ``base_plan`` is built once, for the ``projects`` that are
    recent at the earliest cutoff, and then filtered for each run. Runs in the same period are
    published sequentially in the order given; different periods are published concurrently.
    """
    project_starts = projects.select("project_number", "first_task_start")
    plan_with_starts = materialize(
        lookup(base_plan, project_starts, ["project_number"])
    )

    def publish_sequentially(run_ids: list[int]) -> None:
        for run_id in run_ids:
            settings = settings_by_run[run_id]
            is_recent = F.col("first_task_start") > time_literal(settings.cutoff)
            plan = plan_with_starts.filter(is_recent).drop("first_task_start")
            destination.replace_all(
                build_outputs(plan, settings, run_id), settings.period
            )

    runs_by_period = defaultdict(list)
    for run_id, settings in settings_by_run.items():
        runs_by_period[settings.period.first_day].append(run_id)
    run_concurrently(
        plan_with_starts.sparkSession,
        [partial(publish_sequentially, ids) for ids in runs_by_period.values()],
    )


def summarize_snapshots(destination: Destination) -> DataFrame:
    """Return each snapshot's run ID, plan and watch list row counts, and total estimate."""
    snapshots = union_all(
        destination.read_snapshots(name).withColumn("output", F.lit(name))
        for name in (PLAN_TABLE, WATCH_LIST_TABLE, VARIABLES_TABLE)
    )
    return snapshots.groupBy(F.col("period_start").cast("date"), "period_label").agg(
        F.max(F.col("run_id").cast("long")).alias("run_id"),
        F.count_if(F.col("output") == PLAN_TABLE).alias("plan_rows"),
        F.count_if(F.col("output") == WATCH_LIST_TABLE).alias("watched_projects"),
        total(F.col("estimate").cast("double")).alias("estimate_total"),
    )
