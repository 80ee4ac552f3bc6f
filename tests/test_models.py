"""Evaluate the models on holdout data and against simple baselines."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadline.definitions import build_query
from loadline.effort.jobs import daily_task_hours, named_time_entries
from loadline.models import assignees, daily_hours, demand, jobs, late_risk, roles
from loadline.reports.jobs import task_status
from loadline.settings import DEFAULT_HOLDOUT_START as SPLIT
from loadline.sources.tables import Tables
from tests.support import at, create_df, collect_rows, run_sql


def run_reference_sql(name, data_dir):
    return run_sql(build_query(name), data_dir).to_pandas()


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_effects_match_closed_form_ridge_solution(spark, medium_data):
    daily_totals = run_reference_sql("daily_task_hours", medium_data)
    features = daily_totals[["user_name", "task_name"]]
    design = pd.get_dummies(features, prefix=["person", "task"], dtype=float)
    matrix = design.to_numpy()
    mean = daily_totals.actual_hours.mean()
    normal_matrix = matrix.T @ matrix + 20 * np.eye(design.shape[1])
    solution = np.linalg.solve(
        normal_matrix, matrix.T @ (daily_totals.actual_hours - mean)
    )

    effects = to_pandas(jobs.person_task_effects(spark, medium_data))
    assert len(effects) == design.shape[1]
    effects = effects.set_index(effects.kind + "_" + effects.name).loc[design.columns]
    assert effects.effect.to_numpy() == pytest.approx(solution, abs=0.005)
    assert list(effects.days) == list(design.sum())
    assert effects.base_hours.to_numpy() == pytest.approx(mean)


def test_hours_model_beats_median_baseline_without_label_leakage(spark, medium_data):
    daily_totals = run_reference_sql("daily_task_hours", medium_data)
    median = daily_totals[daily_totals.work_date < SPLIT].actual_hours.median()
    predictions = to_pandas(jobs.learned_daily_hours(spark, medium_data))
    assert len(predictions) == (daily_totals.work_date >= SPLIT).sum()
    mae = (
        (predictions.actual_hours - predictions.predicted_hours)
        .abs()
        .mean(skipna=False)
    )
    assert mae < 0.85 * (predictions.actual_hours - median).abs().mean()

    masked_hours = F.expr("if(year(work_date) < 2024, actual_hours, 99)")
    masked_df = (
        daily_task_hours(spark, medium_data)
        .withColumn("actual_hours", masked_hours)
        .repartition(7)
    )
    masked_predictions = to_pandas(daily_hours.predict_holdout(masked_df, SPLIT))
    assert sorted(masked_predictions.predicted_hours) == sorted(
        predictions.predicted_hours
    )


def test_hours_model_handles_unseen_categories(spark):
    schema = (
        "service_code string, task_name string, user_name string, client_name string"
    )
    history = create_df(
        spark, f"{schema}, actual_hours double", [("s", "t", "u", "c", 3.0)]
    )
    predictions = daily_hours.HoursModel.fit(history).predict(
        create_df(spark, schema, [("new", None)])
    )
    assert predictions.first().predicted_hours == pytest.approx(3.0)


def test_risk_model_ranks_late_tasks_higher_without_label_leakage(spark, medium_data):
    predictions = to_pandas(jobs.late_task_risk(spark, medium_data))
    assert predictions.risk.between(0, 1).all()
    labeled = predictions.dropna()
    was_late = labeled.was_late.astype(bool)
    concordant_pairs = (
        labeled.risk[was_late].to_numpy()[:, None] > labeled.risk[~was_late].to_numpy()
    )
    assert concordant_pairs.mean() > 0.78

    masked_completion = F.expr("if(year(plan_start) < 2024, act_complete, NULL)")
    masked_df = (
        task_status(spark, medium_data)
        .withColumn("act_complete", masked_completion)
        .repartition(7)
    )
    assignments = Tables(spark, medium_data)["task_assignments"]
    masked_predictions = to_pandas(
        late_risk.predict_late_task_risk(masked_df, assignments, SPLIT)
    )
    assert sorted(masked_predictions.risk) == sorted(predictions.risk)


def test_suggestions_beat_popularity_baseline_without_label_leakage(spark, medium_data):
    key_columns = ["source_project", "task_key"]
    tasks = run_reference_sql("task_status", medium_data)
    assignments = (
        run_sql("SELECT DISTINCT * FROM task_assignments", medium_data)
        .to_pandas()
        .dropna()
    )
    train = assignments.merge(tasks[tasks.plan_start < SPLIT][key_columns])
    holdout = assignments.merge(tasks[tasks.plan_start >= SPLIT][key_columns])
    top_assignees = train.user_name.value_counts().index[:3]

    result = jobs.suggest_assignees(spark, medium_data).toArrow()
    suggestions = result.to_pandas()
    assert len(suggestions) == 3 * (tasks.plan_start >= SPLIT).sum()
    assert set(suggestions.groupby(key_columns).user_name.nunique()) == {3}
    assert set(suggestions.user_name) <= set(train.user_name)
    hits = len(suggestions.merge(holdout).drop_duplicates(key_columns))
    assert hits > 3 * len(
        holdout[holdout.user_name.isin(top_assignees)].drop_duplicates(key_columns)
    )

    train_df = create_df(
        spark, "task_assignments", train.to_dict("records")
    ).repartition(7)
    train_only_result = assignees.suggest_assignees(
        task_status(spark, medium_data), train_df, SPLIT
    )
    assert Counter(collect_rows(train_only_result)) == Counter(collect_rows(result))


def test_role_clusters_explain_variance_and_are_partition_invariant(
    spark, medium_data, set_conf
):
    entries = run_reference_sql("named_time_entries", medium_data).query(
        "actual_hours > 0"
    )
    hours = entries.pivot_table(
        "actual_hours", "user_name", "service_code", "sum", fill_value=0
    )
    shares = hours.div(hours.sum(axis=1), axis=0)
    clusters = to_pandas(jobs.work_profile_clusters(spark, medium_data)).set_index(
        "user_name"
    )
    assert clusters.hours.to_dict() == hours.sum(axis=1).to_dict()
    assert set(clusters.cluster) == set(range(6))
    residuals = shares - shares.groupby(clusters.cluster).transform("mean")
    assert (residuals**2).to_numpy().sum() < 0.55 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()

    set_conf({"spark.sql.shuffle.partitions": "5"})
    repartitioned = to_pandas(
        roles.cluster_work_roles(named_time_entries(spark, medium_data).repartition(7))
    )
    assert (
        repartitioned.set_index("user_name").cluster.to_dict()
        == clusters.cluster.to_dict()
    )


def test_identical_profiles_share_cluster_with_few_users(spark):
    entries = [
        ("a", "x", 1.0),
        ("a", "y", 2.0),
        ("b", "x", 3.0),
        ("b", "y", 6.0),
        ("c", "z", 1.0),
    ]
    entries_df = create_df(
        spark, "user_name string, service_code string, actual_hours double", entries
    )
    cluster_by_user = dict(
        collect_rows(roles.cluster_work_roles(entries_df).drop("hours"))
    )
    assert cluster_by_user["a"] == cluster_by_user["b"] != cluster_by_user["c"]


def test_role_clusters_distinguish_low_volume_services(spark):
    entries = [("generalist", f"major {n}", 1000.0) for n in range(300)]
    entries += [(f"{n % 5} {n}", f"minor {n % 5}", 1.0) for n in range(100)]
    entries_df = create_df(
        spark, "user_name string, service_code string, actual_hours double", entries
    )
    group_roles = {
        (name[0], role)
        for name, role in collect_rows(
            roles.cluster_work_roles(entries_df).drop("hours")
        )
    }
    assert len(group_roles) == len({role for _, role in group_roles}) == 6


def test_models_distinguish_task_names_with_same_first_word(spark):
    schema = (
        "service_code string, task_name string, user_name string, client_name string"
    )
    daily_rows = [
        ("s", "Layout small", "u", "c", 1.0),
        ("s", "Layout large", "u", "c", 7.0),
    ] * 200
    history = create_df(spark, f"{schema}, actual_hours double", daily_rows)
    for row in (
        daily_hours.HoursModel.fit(history).predict(history.distinct()).collect()
    ):
        assert row.predicted_hours == pytest.approx(row.actual_hours, abs=0.3)

    start = at("2023-06-01")
    late_end = at("2023-07-01")
    past_tasks = [
        ("Layout small", start, "ana"),
        ("Layout large", late_end, "ben"),
    ] * 50
    tasks = [
        ("old", str(n), name, start, start, end)
        for n, (name, end, _) in enumerate(past_tasks)
    ]
    tasks += [
        ("new", size, f"Layout {size}", SPLIT, SPLIT, None)
        for size in ("small", "large")
    ]
    timestamp_fields = ", ".join(
        f"{t} timestamp_ntz" for t in ("plan_start", "plan_complete", "act_complete")
    )
    string_fields = "source_project string, task_key string, task_name string"
    tasks_df = create_df(spark, f"{string_fields}, {timestamp_fields}", tasks)
    assignments = create_df(
        spark,
        "task_assignments",
        [(str(n), "old", p[2]) for n, p in enumerate(past_tasks)],
    )
    predictions = late_risk.predict_late_task_risk(tasks_df, assignments, SPLIT)
    risk = dict(collect_rows(predictions.select("task_key", "risk")))
    assert risk["small"] < 0.3 and risk["large"] > 0.7
    top_suggestions = assignees.suggest_assignees(tasks_df, assignments, SPLIT).where(
        "place = 1"
    )
    assert dict(collect_rows(top_suggestions.select("task_key", "user_name"))) == {
        "small": "ana",
        "large": "ben",
    }


def test_forecast_uses_multi_year_history(spark):
    entries = [("s", at("2021-06-01"), 1e6), ("s", at("2023-12-20"), 80.0)]
    schema = "service_code string, work_date timestamp_ntz, actual_hours double"
    history = create_df(spark, schema, entries)
    capped_history = history.withColumn(
        "actual_hours", F.least("actual_hours", F.lit(80.0))
    )
    uncapped, capped = (
        to_pandas(demand.forecast_demand(df, SPLIT)) for df in (history, capped_history)
    )
    assert abs(uncapped.forecast_hours.sum() - capped.forecast_hours.sum()) > 1


def test_forecast_beats_prior_year_mean_baseline(spark, medium_data):
    entries = run_sql(
        "FROM time_entries WHERE year(work_date) = 2023", medium_data
    ).to_pandas()
    prior_year_mean = entries.groupby("service_code").actual_hours.sum() / 24
    forecast = to_pandas(jobs.service_demand_forecast(spark, medium_data))
    error = (forecast.actual_hours - forecast.forecast_hours).abs().sum(skipna=False)
    assert (
        error
        < (forecast.actual_hours - forecast.service_code.map(prior_year_mean))
        .abs()
        .sum()
    )


def test_constant_demand_forecast_scales_with_workdays(spark):
    days = [at("2023-01-01") + timedelta(n) for n in range(365)]
    entries = [("steady", day, 2.0) for day in days if day.weekday() < 5]
    entries += [
        ("steady", SPLIT, 500.0),
        ("ended", at("2020-01-01"), 9.0),
        ("new", SPLIT, 1.0),
    ]
    schema = "service_code string, work_date timestamp_ntz, actual_hours double"
    forecast_df = demand.forecast_demand(create_df(spark, schema, entries), SPLIT)
    forecast = to_pandas(forecast_df).sort_values(["service_code", "period_start"])
    assert list(forecast.forecast_hours) == pytest.approx([0, 0, 0, 0, 20, 26, 20, 22])
    assert list(forecast.actual_hours) == [0, 0, 0, 0, 500, 0, 0, 0]
