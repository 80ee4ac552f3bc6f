"""Test the query plan properties that let jobs scale to large and skewed data."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadline.effort import estimates
from loadline.effort import jobs as effort
from loadline.plans import capacity, pipeline
from loadline.plans import jobs as plans
from loadline.sources import records, responses
from loadline.sources.tables import Tables
from loadline.staffing import jobs as staffing
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    make_response,
    collect_rows,
    write_tables,
)

ROWS = 60_000


@pytest.fixture
def skew_matters(as_on_a_cluster, set_conf):
    """Lower the AQE skew join thresholds to match the size of the test data."""
    set_conf(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def rows(spark, *exprs):
    """Select ``exprs`` from rows with a sequential ``id``, a third of which share a ``hot`` key."""
    skewed_df = spark.range(0, ROWS, numPartitions=12).selectExpr(
        "string(id) AS id", "string(if(id % 3 = 0, 0, id)) AS hot"
    )
    return skewed_df.selectExpr(*exprs)


def assert_no_skew(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() >= ROWS
    assert max(partition_sizes.values()) < ROWS / 10


@pytest.mark.usefixtures("skew_matters")
class TestHotKeysAreSplit:
    def test_entries_skewed_by_timesheet(self, spark):
        entries_df = rows(
            spark, "nullif(hot, '0') AS timesheet_key", "double(id) AS actual_hours"
        )
        timesheets_df = rows(
            spark, "nullif(id, '0') AS timesheet_key", "id AS user_name"
        )
        assert_no_skew(estimates.named_entries(entries_df, timesheets_df))

    def test_tasks_skewed_by_project(self, spark):
        projects_df = rows(spark, "id AS project_number").distinct()
        tasks_df = rows(
            spark,
            "hot AS project_number",
            "hot AS source_project",
            "md5(id) AS task_key",
        )
        assert_no_skew(capacity.join_projects_to_tasks(projects_df, tasks_df))

    def test_assignments_skewed_by_task(self, spark):
        tasks_df = rows(spark, "'p' AS source_project", "id AS task_key")
        completions_df = tasks_df.withColumn("act_complete", F.lit("done"))
        assignments_df = rows(
            spark, "'p' AS source_project", "hot AS task_key", "md5(id) AS user_name"
        )
        assert_no_skew(
            capacity.join_task_details(tasks_df, completions_df, assignments_df)
        )

    def test_plan_skewed_by_user_and_task_name(self, spark):
        plan_df = rows(
            spark, "hot AS user_name", "hot AS task_name", "md5(id) AS task_key"
        )
        client_estimates_df = rows(
            spark, "id AS user_name", "id AS task_name", "1d AS estimate"
        )
        assert_no_skew(
            capacity.with_estimates(
                plan_df, estimates.user_task_estimates(client_estimates_df)
            )
        )


@pytest.mark.parametrize(
    "sizes", [(60_000, 40_000), (5_000, 5_000, 5_000), (40_000, 0, 60_000)]
)
def test_null_join_keys_are_distributed_with_default_skew_settings(
    spark, set_conf, sizes
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    key_exprs = "'p' AS source_project", "string(if(id % 50 = 0, NULL, id)) AS task_key"
    dfs = [
        spark.range(n).selectExpr(*key_exprs, f"id % 3 AS v{i}")
        for i, n in enumerate(sizes)
    ]
    result = capacity.join_task_details(*dfs)
    partition_sizes = [
        count
        for _, count in collect_rows(result.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 10

    expected, *detail_dfs = (df.fillna("none") for df in dfs)
    for detail_df in detail_dfs:
        expected = expected.join(detail_df, list(capacity.TASK_KEY_COLUMNS), "left")
    value_columns = [f"v{i}" for i in range(len(sizes))]
    assert_same_rows(
        result.groupBy(*value_columns).count(), expected.groupBy(*value_columns).count()
    )


def test_only_latest_records_for_required_projects_are_stored(spark):
    response_rows = [
        make_response(1, "task", "recent", [{"taskKey": "superseded"}], "2024-03-01"),
        *[make_response(2, "task", "recent", [{"taskKey": "current"}], "2024-03-02")]
        * 2,
        make_response(3, "task", "old", [{"taskKey": "unneeded"}]),
        make_response(4, "task", "old", "<html>"),
    ]
    required_projects_df = create_df(spark, "project_number string", [("recent",)])
    result = pipeline.settle(
        create_df(spark, "api_responses", response_rows), "task", required_projects_df
    )
    stored_df = spark.read.parquet(*result.answers.inputFiles())
    assert collect_rows(stored_df.selectExpr("explode(records.taskKey)")) == [
        ("current",)
    ]
    expected_outcomes = [(1, "good"), (2, "good"), (3, "good"), (4, "malformed_json")]
    assert_same_rows(result.judged.select("response_id", "outcome"), expected_outcomes)


def test_duplicates_in_all_task_tables_do_not_cause_join_explosion(spark, tmp_path):
    num_duplicates = 20_000
    data = write_tables(
        tmp_path,
        project_report=[(0, "p", "2024-01-01")],
        project_tasks=[("t", "p", "p", "Copy", None, "2024-03-18", "2024-03-19")]
        * num_duplicates,
        task_completions=[("t", "p", None)] * num_duplicates,
        task_assignments=[("t", "p", "ana"), ("t", "p", None)] * num_duplicates,
    )
    assert (
        collect_rows(plans.fallback_estimates(spark, data).select("plan_rows"))
        == [(num_duplicates**3,)] * 2
    )
    assert plans.unstaffed_projects(spark, data).count() == 1
    assert plans.near_name_estimates(spark, data).count() == 0
    assert staffing.open_bookings(spark, data).count() == 1
    assert staffing.staffing_candidates(spark, data).count() == 0


def test_estimates_prune_comments_column_and_push_down_null_filters(
    spark, medium_data, set_conf
):
    set_conf({"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_physical_plan(effort.user_task_estimates(spark, medium_data))
    assert "comments" not in plan
    assert "IsNotNull(campaign_name)" in plan and "IsNotNull(user_name)" in plan


def test_bodies_are_parsed_once_and_superseded_responses_dropped_before_shuffle(
    spark, medium_data
):
    decoded_df = responses.decode_latest(
        Tables(spark, medium_data)["api_responses"], "timesheet"
    )
    plan = get_physical_plan(
        records.time_entries(decoded_df).filter("actual_hours > 0")
    )
    assert plan.count("from_json") == 1
    assert "row_number(), 1, Partial" in plan
