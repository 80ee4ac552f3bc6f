"""Fill in missing plan estimates from related history or by fuzzy matching on task name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.effort.estimates import ESTIMATE_KEYS
from loadline.functions.text import fold_name
from loadline.operators.edit_distance import fuzzy_join
from loadline.operators.joins import lookup
from loadline.operators.ordering import first_per_group
from loadline.plans import capacity
from loadline.plans.capacity import TASK_KEY_COLUMNS
from loadline.settings import CLIENT_TASK_PATTERN


def count_plan_pairs(
    projects: DataFrame,
    tasks: DataFrame,
    completions: DataFrame,
    assignments: DataFrame,
    client_task_pattern: str = CLIENT_TASK_PATTERN,
) -> DataFrame:
    """Count ``plan_rows`` for each (user, task name) pair, including pairs with nulls.

    Duplicates are aggregated before the joins and their counts multiplied, avoiding join fan-out.
    """
    grouped_inputs = {
        "listed": tasks.groupBy("project_number", *TASK_KEY_COLUMNS, "task_name"),
        "completed": completions.groupBy(*TASK_KEY_COLUMNS),
        "assigned": assignments.groupBy(*TASK_KEY_COLUMNS, "user_name"),
    }
    counts = [
        grouped.agg(F.count("*").alias(name))
        for name, grouped in grouped_inputs.items()
    ]
    joined = capacity.join_projects_to_tasks(projects, *counts).fillna(
        1, list(grouped_inputs)
    )
    return (
        capacity.drop_client_tasks(joined, client_task_pattern)
        .groupBy(*ESTIMATE_KEYS)
        .agg(F.expr("sum(listed * completed * assigned)").alias("plan_rows"))
    )


def get_assignee_task_pairs(tasks: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the distinct (assignee, task name) pairs, excluding pairs with nulls."""
    task_names = tasks.select(*TASK_KEY_COLUMNS, "task_name").distinct()
    assignees = assignments.select(*TASK_KEY_COLUMNS, "user_name").distinct()
    joined = lookup(task_names, assignees, TASK_KEY_COLUMNS, "inner", match_nulls=True)
    return joined.select(*ESTIMATE_KEYS).dropna().distinct()


def compute_fallback_estimates(pairs: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return an estimate and its ``basis`` for each pair from :func:`count_plan_pairs`.

    The basis is the first available of: the pair's ``own`` estimate, the ``task`` mean across all
    users, or the ``person`` mean across all of that user's tasks. Otherwise it is ``none``.
    """
    basis_keys = {"own": ESTIMATE_KEYS, "task": ["task_name"], "person": ["user_name"]}
    for basis, keys in basis_keys.items():
        pairs = lookup(
            pairs, estimates.groupBy(*keys).agg(F.avg("estimate").alias(basis)), keys
        )
    basis_labels = [F.when(F.col(basis).isNotNull(), basis) for basis in basis_keys]
    return pairs.select(
        *ESTIMATE_KEYS,
        "plan_rows",
        F.coalesce(*basis_labels, F.lit("none")).alias("basis"),
        F.coalesce(*basis_keys).alias("estimate"),
    )


def fuzzy_match_estimates(
    pairs: DataFrame, estimates: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each pair that has no estimate to the same user's estimate for the closest task name.

    ``pairs`` comes from :func:`get_assignee_task_pairs`. Normalized names must be at most
    ``max_distance`` edits apart. Ties go to the name that sorts first.
    """
    missing = pairs.join(estimates, list(ESTIMATE_KEYS), "left_anti")
    candidates = estimates.select(
        "user_name", F.col("task_name").alias("matched_name"), "estimate"
    )
    matches = fuzzy_join(
        missing.withColumn("text", fold_name("task_name")),
        candidates.withColumn("known_text", fold_name("matched_name")),
        ["user_name"],
        max_distance,
    )
    best_matches = first_per_group(matches, ESTIMATE_KEYS, ["distance", "matched_name"])
    return best_matches.select(*ESTIMATE_KEYS, "matched_name", "distance", "estimate")
