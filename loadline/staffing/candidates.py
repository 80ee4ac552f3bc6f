"""Recommend existing project members for the period's unstaffed tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.effort.estimates import ESTIMATE_KEYS
from loadline.folders import materialize, materialize_all
from loadline.operators.graphs import greedy_matching
from loadline.operators.joins import find_common_members, lookup
from loadline.operators.ordering import top_k
from loadline.plans import capacity
from loadline.settings import Period

SLOT_KEY_COLUMNS = ("project_number", "task_key")


def find_open_slots(
    tasks: DataFrame, completions: DataFrame, assignments: DataFrame, period: Period
) -> DataFrame:
    """Return one row per named, incomplete, unassigned task that starts within the period."""
    unstaffed = capacity.find_unstaffed_tasks(tasks, assignments, period)
    return (
        capacity.filter_tasks_missing_detail(unstaffed, completions, "act_complete")
        .filter(F.col("task_key").isNotNull() & F.col("task_name").isNotNull())
        .groupBy(*SLOT_KEY_COLUMNS)
        .agg(F.min("task_name").alias("task_name"))
    )


def rank_candidates(
    slots: DataFrame, assignments: DataFrame, daily_hours: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` project members per slot, ranked by days worked on its task name.

    Candidates are ranked once per project and task name rather than once per slot.
    """
    slots, project_members, experience = materialize_all(
        slots,
        assignments.select(
            F.col("source_project").alias("project_number"), "user_name"
        ).distinct(),
        daily_hours.groupBy(*ESTIMATE_KEYS).agg(F.count("*").alias("experience")),
    )
    group_keys = ["project_number", "task_name"]
    qualified = find_common_members(
        slots.select(*group_keys).distinct(),
        "user_name",
        project_number=project_members,
        task_name=experience,
    )
    top_candidates = top_k(
        qualified, group_keys, [F.desc("experience"), "user_name"], k
    )
    slot_candidates = lookup(slots, top_candidates, group_keys, "inner")
    return slot_candidates.select(
        *SLOT_KEY_COLUMNS, "place", "task_name", "user_name", "experience"
    )


def assign_candidates(candidates: DataFrame) -> DataFrame:
    """Greedily match candidates to slots one-to-one, in descending order of experience.

    A slot whose candidates were all assigned elsewhere is returned with a null ``user_name``.
    """
    candidates = materialize(
        candidates.select(*SLOT_KEY_COLUMNS, "user_name", "experience")
    )
    order_by = [F.desc("experience"), *SLOT_KEY_COLUMNS, "user_name"]
    matches = greedy_matching(candidates, SLOT_KEY_COLUMNS, ["user_name"], order_by)
    return (
        candidates.select(*SLOT_KEY_COLUMNS)
        .distinct()
        .join(matches, list(SLOT_KEY_COLUMNS), "left")
    )
