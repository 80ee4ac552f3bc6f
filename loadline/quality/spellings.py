"""Detect spelling variants of names, since each variant gets separate history and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize
from loadline.functions.text import fold_name
from loadline.operators.edit_distance import find_one_edit_edges, text_id
from loadline.operators.graphs import with_connected_components
from loadline.operators.joins import lookup, union_all


def cluster_task_names(*tables: DataFrame) -> DataFrame:
    """Return each ``task_name`` with its count (``uses``) and its cluster's most frequent name.

    Two names share an edge if they are equal or one edit apart after normalization. Each cluster
    is a connected component of that graph, and ``spellings`` is its size.
    """
    name_counts = materialize(
        union_all(df.select("task_name") for df in tables)
        .filter(F.col("task_name").isNotNull())
        .groupBy("task_name")
        .agg(F.count("*").alias("uses"))
        .withColumn("text", fold_name("task_name"))
    )
    edges = find_one_edit_edges(name_counts.select("text").distinct())
    clustered = with_connected_components(
        name_counts.withColumn("node", text_id(F.col("text"))), "node", edges
    )
    canonical_names = clustered.groupBy("component").agg(
        F.min(F.struct(-F.col("uses"), "task_name"))["task_name"].alias(
            "standard_name"
        ),
        F.count("*").alias("spellings"),
    )
    return lookup(clustered, canonical_names, ["component"]).select(
        "task_name", "uses", "standard_name", "spellings"
    )


def find_misspelled_assignees(
    assignments: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return assignee names that match an employee only after normalizing case and whitespace.

    The plan treats such a name as a different person, with no estimates and a separate workload.
    If several employees match, ``listed_name`` is the name that sorts first.
    """
    normalized_name = F.lower(fold_name("user_name")).alias("loose_name")
    assignment_counts = assignments.groupBy("user_name").agg(
        F.count("*").alias("assignments")
    )
    unmatched = assignment_counts.join(
        employees.select("user_name").distinct(), "user_name", "left_anti"
    )
    employee_names = employees.groupBy(normalized_name).agg(
        F.min("user_name").alias("listed_name")
    )
    return lookup(
        unmatched.select("*", normalized_name), employee_names, ["loose_name"], "inner"
    ).drop("loose_name")
