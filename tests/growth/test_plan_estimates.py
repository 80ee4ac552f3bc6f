"""Scalability tests for joining estimates into a capacity plan."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from loadline.effort.estimates import named_entries
from loadline.operators.joins import left_join_children
from loadline.plans.jobs import capacity_plan
from tests.growth.sessions import ENTRIES, TIMESHEETS
from tests.support import (
    assert_same_rows,
    create_df,
    count_exchange_rows,
    collect_rows,
    write_tables,
)


def test_plan_shuffles_entries_once_after_owner_join(spark, tmp_path, as_on_a_cluster):
    data_dir = write_tables(
        tmp_path,
        time_entries=ENTRIES,
        timesheets=TIMESHEETS,
        project_report=[(0, "p", "2024-01-01")],
        project_tasks=[("t", "p", "p", "x")],
        task_assignments=[("t", "p", "person 0")],
    )
    plan = capacity_plan(spark, data_dir)
    assert count_exchange_rows(plan) < 2.5 * len(ENTRIES)
    assert collect_rows(plan.select("user_name", "estimate")) == [("person 0", 2.0)]


def test_timesheets_with_many_owners_are_read_once(spark, counting_reads):
    names = [f"person {n}" for n in range(20)]
    timesheets, rows_read = counting_reads(
        create_df(spark, "timesheets", [(None, "k", n) for n in names * 2])
    )
    with_owners = named_entries(
        create_df(spark, "time_entries", [{"entry_id": 1}]), timesheets
    )
    assert_same_rows(
        with_owners.select("entry_id", "user_name"), [(1, name) for name in names]
    )
    assert rows_read.value == 2 * len(names)


def test_high_fanout_keys_are_detected_once(spark, counting_reads):
    rows = [("k", n) for n in range(20)]
    children, rows_read = counting_reads(create_df(spark, "key string, n int", rows))
    assert_same_rows(
        left_join_children(create_df(spark, "key string", [("k",)]), ["key"], children),
        rows,
    )
    # One scan to detect the keys, one to size their salt buckets, and one for the join.
    assert rows_read.value <= 3 * len(rows)


def test_tasks_join_all_child_tables_in_one_shuffle(spark, as_on_a_cluster):
    tasks, *children = (
        create_df(
            spark,
            f"key string, value_{index} int",
            [(str(n), index) for n in range(500)],
        )
        for index in range(3)
    )
    result = left_join_children(tasks, ["key"], *children)
    assert count_exchange_rows(result) <= 3 * 500
    assert_same_rows(result, [(str(n), 0, 1, 2) for n in range(500)])


def test_key_skewed_only_in_tasks_is_split_across_partitions(
    spark, as_on_a_cluster, set_conf
):
    set_conf({"spark.sql.shuffle.partitions": "12"})
    tasks = spark.range(30_000).selectExpr("string(NULL) AS key", "id")
    children = create_df(spark, "key string, a int", [(None, 1)]), create_df(
        spark, "key string, b int", []
    )
    rows = collect_rows(
        left_join_children(tasks, ["key"], *children).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert_same_rows(
        [row[:4] for row in rows], [(None, n, 1, None) for n in range(30_000)]
    )
    assert max(Counter(row[4] for row in rows).values()) < len(rows) / 3
