"""Staffing pools, colleague similarity and key-person risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.operators.cosine import find_nearest_neighbours
from loadline.operators.graphs import build_star_edges, with_connected_components
from loadline.operators.joins import lookup
from loadline.plans.capacity import TASK_KEY_COLUMNS


def find_staffing_pools(assignments: DataFrame) -> DataFrame:
    """Return each person's ``pool``: their connected component in the graph of shared tasks.

    A pool is labelled with its minimum user name. Pools share no tasks, so they can be planned
    independently.
    """
    valid_assignments = assignments.filter(F.col("user_name").isNotNull())
    edges = build_star_edges(valid_assignments, TASK_KEY_COLUMNS, "user_name")
    people = with_connected_components(
        valid_assignments.select("user_name").distinct(), "user_name", edges
    )
    pools = people.groupBy("component").agg(
        F.min("user_name").alias("pool"), F.count("*").alias("pool_size")
    )
    return lookup(people, pools, ["component"]).drop("component")


def find_similar_colleagues(daily_hours: DataFrame, k: int = 5) -> DataFrame:
    """Return each person's ``k`` nearest colleagues by cosine similarity of hours per task name."""
    feature_weights = (
        daily_hours.filter(F.col("actual_hours") > 0)
        .groupBy(F.col("user_name").alias("id"), F.col("task_name").alias("feature"))
        .agg(F.sum("actual_hours").alias("weight"))
    )
    column_renames = {"id": "user_name", "neighbour": "colleague"}
    return find_nearest_neighbours(feature_weights, k).withColumnsRenamed(
        column_renames
    )


def find_key_people(daily_hours: DataFrame) -> DataFrame:
    """Return the person with the most days on each task name and their ``share`` of its total."""
    person_days = F.col("own_days")
    return (
        daily_hours.groupBy("task_name", "user_name")
        .agg(F.count("*").alias("own_days"))
        .groupBy("task_name")
        .agg(
            F.count("*").alias("people"),
            F.sum(person_days).alias("days"),
            F.min(F.struct(-person_days, "user_name"))["user_name"].alias("key_person"),
            (F.max(person_days) / F.sum(person_days)).alias("share"),
        )
    )
