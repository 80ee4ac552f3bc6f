"""Recommend assignees for a task based on past assignments of similar tasks.

Candidates come from five tiers. Each tier only fills the slots left by the tiers before it:

1. members of the task's project who were assigned this kind of task in any project, with a boost
   if the task name also matches,
2. the remaining project members,
3. users who were assigned a task with the same name,
4. users who were assigned the same kind of task,
5. the most frequently assigned users overall.

Within a tier, assignments are weighted by recency.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize, materialize_all
from loadline.functions.text import task_kind, name_feature
from loadline.functions.times import time_literal
from loadline.operators.joins import find_common_members, lookup, union_all
from loadline.operators.ordering import top_k
from loadline.plans.capacity import TASK_KEY_COLUMNS
from loadline.reports.progress import deduplicate_assignments

HALF_LIFE_DAYS = 180

_TASK_PROFILE_KEYS = ("source_project", "task_kind", "whole_name")


def suggest_assignees(
    deduplicated_tasks: DataFrame,
    assignments: DataFrame,
    holdout_start: datetime,
    k: int = 3,
) -> DataFrame:
    """Return ``k`` users, ranked by ``place``, for each task planned on or after ``holdout_start``.

    Only assignments of earlier tasks are used for training.
    """
    cutoff = time_literal(holdout_start)
    name_features = task_kind("task_name").alias("task_kind"), name_feature(
        "task_name"
    ).alias("whole_name")
    tasks = materialize(
        deduplicated_tasks.select(*TASK_KEY_COLUMNS, "plan_start", *name_features)
    )
    train = tasks.filter(tasks.plan_start < cutoff)
    holdout = tasks.filter(tasks.plan_start >= cutoff)
    # Integer weights make the sum independent of aggregation order.
    weight = (
        F.floor(1_000 * F.pow(0.5, F.datediff(cutoff, "plan_start") / HALF_LIFE_DAYS))
        + 1
    )
    history = materialize(
        lookup(deduplicate_assignments(assignments), train, TASK_KEY_COLUMNS, "inner")
        .groupBy(*_TASK_PROFILE_KEYS, "user_name")
        .agg(F.sum(weight).alias("score"))
    )
    ranked = _rank_candidates(
        holdout.select(*_TASK_PROFILE_KEYS).distinct(), history, k
    )
    return lookup(holdout, ranked, _TASK_PROFILE_KEYS, "inner").select(
        *TASK_KEY_COLUMNS, "place", "user_name"
    )


def _rank_candidates(profiles: DataFrame, history: DataFrame, k: int) -> DataFrame:
    def sum_scores(*keys: str, name: str) -> DataFrame:
        return history.groupBy(*keys, "user_name").agg(F.sum("score").alias(name))

    overall_scores = sum_scores(name="overall")
    profiles, project_scores, kind_scores, name_scores = materialize_all(
        profiles,
        sum_scores("source_project", name="on_project"),
        lookup(sum_scores("task_kind", name="on_kind"), overall_scores, ["user_name"]),
        sum_scores("whole_name", name="on_name"),
    )

    def select_top_users(scores: DataFrame, key: str, score_col: str) -> DataFrame:
        top_users = top_k(scores, [key], [F.desc(score_col), "user_name"], k)
        return lookup(profiles, top_users, [key], "inner").withColumnRenamed(
            score_col, "score"
        )

    top_overall = overall_scores.orderBy(F.desc("overall"), "user_name").limit(k)
    fallback_users = top_overall.agg(
        F.collect_list(F.struct("user_name", "overall"))
    ).scalar()
    tiers = [
        _find_specialists(profiles, project_scores, kind_scores, name_scores, k),
        select_top_users(project_scores, "source_project", "on_project"),
        select_top_users(name_scores, "whole_name", "on_name"),
        select_top_users(kind_scores, "task_kind", "on_kind"),
        profiles.withColumn("stand_bys", fallback_users).select(
            *_TASK_PROFILE_KEYS, F.inline("stand_bys").alias("user_name", "score")
        ),
    ]
    specialist_score = F.max(F.when(F.col("circle") == 0, F.col("score")))
    score = F.coalesce(specialist_score, F.min_by("score", "circle"))
    candidates = (
        union_all(
            users.select(
                *_TASK_PROFILE_KEYS, "user_name", "score", F.lit(tier).alias("circle")
            )
            for tier, users in enumerate(tiers)
        )
        .groupBy(*_TASK_PROFILE_KEYS, "user_name")
        .agg(F.min("circle").alias("circle"), score.alias("score"))
    )
    return top_k(
        candidates, _TASK_PROFILE_KEYS, ["circle", F.desc("score"), "user_name"], k
    )


def _find_specialists(
    profiles: DataFrame,
    project_scores: DataFrame,
    kind_scores: DataFrame,
    name_scores: DataFrame,
    k: int,
) -> DataFrame:
    """Return the first-tier candidates that could rank in the top ``k``.

    A user may appear twice, in which case the higher score applies. A task name match can only
    increase a score, so the top candidates either have one or already rank highest in their project
    on task kind alone. This avoids listing every member of a large team for every task name.
    """

    def with_score(users: DataFrame, experience: Column) -> DataFrame:
        return users.withColumn(
            "score", F.sqrt("on_project") * experience / F.col("overall")
        )

    keys = ["source_project", "task_kind"]
    project_kinds = profiles.select(*keys).distinct()
    by_kind = find_common_members(
        project_kinds, "user_name", source_project=project_scores, task_kind=kind_scores
    )
    top_users = top_k(
        with_score(by_kind, F.col("on_kind")), keys, [F.desc("score"), "user_name"], k
    )
    by_name = find_common_members(
        profiles, "user_name", source_project=project_scores, whole_name=name_scores
    )
    by_name_and_kind = lookup(by_name, kind_scores, ["task_kind", "user_name"], "inner")
    return union_all(
        [
            lookup(profiles, top_users, keys, "inner"),
            with_score(by_name_and_kind, F.col("on_kind") + F.col("on_name")),
        ]
    )
