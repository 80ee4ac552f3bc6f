"""Modelling jobs that read their input tables from a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadline import stages
from loadline.effort.jobs import daily_task_hours, named_time_entries
from loadline.models import assignees, daily_hours, demand, effects, late_risk, roles
from loadline.reports import progress
from loadline.settings import DEFAULT_HOLDOUT_START
from loadline.sources.tables import Tables


def person_task_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate person and task name effects, so hours can be estimated for any pair."""
    return effects.fit_person_task_effects(
        stages.load_daily_sums(Tables(spark, data_dir))
    )


def learned_daily_hours(
    spark: SparkSession, data_dir: str, holdout_start: datetime = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Predict daily hours in the holdout period from the service, task, person and client."""
    return daily_hours.predict_holdout(daily_task_hours(spark, data_dir), holdout_start)


def late_task_risk(
    spark: SparkSession, data_dir: str, holdout_start: datetime = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each holdout task finishes after its planned end date."""
    tables = Tables(spark, data_dir)
    tasks = stages.load_task_summaries(tables)
    return late_risk.predict_late_task_risk(
        tasks, tables["task_assignments"], holdout_start
    )


def suggest_assignees(
    spark: SparkSession, data_dir: str, holdout_start: datetime = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Suggest three assignees for each holdout task based on past assignments of similar tasks."""
    tables = Tables(spark, data_dir)
    tasks = progress.deduplicate_tasks(stages.load_tasks(tables))
    return assignees.suggest_assignees(tasks, tables["task_assignments"], holdout_start)


def work_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people into six work roles by the distribution of their hours across services."""
    return roles.cluster_work_roles(named_time_entries(spark, data_dir))


def service_demand_forecast(
    spark: SparkSession, data_dir: str, holdout_start: datetime = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Forecast each service's hours for four half-month periods, alongside the actual hours."""
    return demand.forecast_demand(
        Tables(spark, data_dir)["time_entries"], holdout_start
    )
