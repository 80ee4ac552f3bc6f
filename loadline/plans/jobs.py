"""Planning and publishing jobs over a directory of input tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadline import stages
from loadline.effort import estimates
from loadline.effort.jobs import user_task_estimates
from loadline.folders import materialize, materialize_all
from loadline.plans import capacity, missing_estimates, pipeline, publishing, runs
from loadline.session import run_concurrently
from loadline.settings import EXPORT_TIME_SETTINGS, PlanSettings
from loadline.sinks.destination import Destination
from loadline.sources import records, responses
from loadline.sources.tables import Tables

TRIAL_PROJECT_LIMIT = 50


def planning_periods(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Compute the period, period label and lookback cutoff for each requested run."""
    return runs.build_planning_periods(
        Tables(spark, data_dir)["plan_runs"], settings.lookback_days
    )


def period_variables(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = EXPORT_TIME_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write the start, the end and an hours placeholder for each requested run's period."""
    periods = planning_periods(spark, data_dir, settings)
    variables = runs.build_period_variables(periods, settings.period_hours)
    return Destination.at(spark, output).replace(publishing.VARIABLES_TABLE, variables)


def recent_projects(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Select the projects whose first task starts within the lookback window or later."""
    return stages.load_recent_projects(Tables(spark, data_dir), settings).select(
        "project_number", "report_pos"
    )


def first_projects(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = EXPORT_TIME_SETTINGS,
    project_limit: int = TRIAL_PROJECT_LIMIT,
) -> DataFrame:
    """Select the first ``project_limit`` recent projects in report order, for a trial run."""
    return capacity.limit_projects(
        recent_projects(spark, data_dir, settings), project_limit
    )


def tasks_with_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the completion time to every stored task record."""
    tables = Tables(spark, data_dir)
    df = capacity.join_task_details(
        stages.load_tasks(tables), stages.load_completions(tables)
    )
    return capacity.reorder_columns(df, capacity.TASK_SET_COLUMNS)


def tasks_with_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the stored tasks of all projects to one row per completion and assignee."""
    df = capacity.join_task_details(*stages.load_task_tables(Tables(spark, data_dir)))
    return df.select(*capacity.TASK_SET_COLUMNS)


def projects_with_tasks(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """List the recent projects with all their tasks and assignees, including client tasks."""
    tables = Tables(spark, data_dir)
    projects = stages.load_recent_projects(tables, settings)
    return capacity.join_projects_to_tasks(projects, *stages.load_task_tables(tables))


def tasks_with_estimates(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Estimate all tasks of the recent projects, including the client tasks that the plan drops."""
    df = projects_with_tasks(spark, data_dir, settings)
    return capacity.with_estimates(df, user_task_estimates(spark, data_dir))


def exclude_client_tasks(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """List the plan rows without adding estimates, which avoids reading the timesheet history."""
    df = projects_with_tasks(spark, data_dir, settings)
    return capacity.drop_client_tasks(df, settings.client_task_pattern)


def capacity_plan(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Build the plan: internal tasks on recent projects, with assignees and daily hours."""
    tables = Tables(spark, data_dir)
    return capacity.build_plan(
        stages.load_recent_projects(tables, settings),
        *stages.load_task_tables(tables),
        user_task_estimates(spark, data_dir),
        settings.client_task_pattern,
    )


def tasks_from_period_end(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """List the plan rows that put their project on the watch list."""
    return capacity.filter_from_period_end(
        capacity_plan(spark, data_dir, settings), settings.period
    )


def watch_list(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """List the projects with a task that is planned to start at or after the end of the period."""
    tables = Tables(spark, data_dir)
    internal_tasks = capacity.drop_client_tasks(
        stages.load_tasks(tables), settings.client_task_pattern
    )
    watched_projects = capacity.watch_list(internal_tasks, settings.period)
    return capacity.filter_tasks_by_project(
        stages.load_recent_projects(tables, settings), watched_projects
    )


def unassigned_tasks(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """List the plan rows with no assignee, including those for projects without tasks."""
    df = exclude_client_tasks(spark, data_dir, settings)
    return capacity.filter_unassigned(df).drop("user_name", "description")


def unstaffed_projects(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """List the projects with an unassigned task that starts within the period."""
    tables = Tables(spark, data_dir)
    tasks = stages.load_planned_tasks(tables, settings)
    return capacity.find_unstaffed_projects(
        tasks, tables["task_assignments"], settings.period
    )


def fallback_estimates(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Fill the plan's missing estimates from other users' history or the assignee's other tasks."""
    tables = Tables(spark, data_dir)
    pairs = missing_estimates.count_plan_pairs(
        stages.load_recent_projects(tables, settings),
        *stages.load_task_tables(tables),
        settings.client_task_pattern,
    )
    pairs, known_estimates = materialize_all(
        pairs, user_task_estimates(spark, data_dir)
    )
    return missing_estimates.compute_fallback_estimates(pairs, known_estimates)


def near_name_estimates(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Fuzzy-match task names to find estimates the plan misses only due to spelling differences."""
    tables = Tables(spark, data_dir)
    tasks = stages.load_planned_tasks(tables, settings)
    pairs = missing_estimates.get_assignee_task_pairs(tasks, tables["task_assignments"])
    pairs, known_estimates = materialize_all(
        pairs, user_task_estimates(spark, data_dir)
    )
    return missing_estimates.fuzzy_match_estimates(pairs, known_estimates)


def first_projects_plan(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = EXPORT_TIME_SETTINGS,
    output: str | None = None,
    project_limit: int = TRIAL_PROJECT_LIMIT,
) -> DataFrame:
    """Publish a trial plan: all recent projects, with tasks only for the first ``project_limit``."""
    tables = Tables(spark, data_dir)
    projects = stages.load_recent_projects(tables, settings)
    trial_projects = capacity.limit_projects(projects, project_limit)
    plan = capacity.build_plan(
        projects,
        *(
            capacity.filter_by_source_project(df, trial_projects)
            for df in stages.load_task_tables(tables)
        ),
        user_task_estimates(spark, data_dir),
        settings.client_task_pattern,
    )
    return publishing.publish(plan, Destination.at(spark, output), settings)[
        publishing.PLAN_TABLE
    ]


def publish_current(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = EXPORT_TIME_SETTINGS,
    output: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Overwrite the plan and the watch list that the planners' spreadsheets read."""
    destination = Destination.at(spark, output, file_format)
    plan = capacity_plan(spark, data_dir, settings)
    return publishing.publish_current(plan, destination, settings)


def publish_snapshots(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = EXPORT_TIME_SETTINGS,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish every requested run under its period, and summarize the retained snapshots."""
    tables = Tables(spark, data_dir)
    run_settings = runs.collect_run_settings(tables["plan_runs"], settings)
    if not run_settings:
        return spark.createDataFrame([], publishing.SUMMARY_SCHEMA)
    earliest_settings = replace(
        settings, as_of=min(run.as_of for run in run_settings.values())
    )
    destination = Destination.at(spark, output, file_format)
    plan = capacity_plan(spark, data_dir, earliest_settings)
    publishing.publish_series(
        plan,
        stages.load_recent_projects(tables, earliest_settings),
        run_settings,
        destination,
    )
    return publishing.summarize_snapshots(destination)


def effort_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily hours per user, task name and client directly from raw API responses."""
    raw_responses = Tables(spark, data_dir)["api_responses"]
    employees = materialize(
        records.employees(responses.decode_latest(raw_responses, "employee"))
    )
    timesheets = pipeline.settle(
        raw_responses, "timesheet", employees.select("employee_key")
    )
    issues = pipeline.find_timesheet_issues(employees, timesheets)
    write_issues = partial(Destination.at(spark, output).replace_all, issues)
    sessions, _ = run_concurrently(
        spark, [partial(pipeline.sessions_of, timesheets.answers), write_issues]
    )
    return estimates.client_estimates(estimates.filter_complete_groups(sessions)).drop(
        "days"
    )


def task_set(
    spark: SparkSession, data_dir: str, settings: PlanSettings = EXPORT_TIME_SETTINGS
) -> DataFrame:
    """Parse raw API responses into one row per task, completion and assignee of recent projects."""
    raw_responses = Tables(spark, data_dir)["api_responses"]
    projects = materialize(
        pipeline.recent_projects(
            responses.decode_latest(raw_responses, "report"), settings
        )
    )
    project_responses = pipeline.filter_by_request_key(
        raw_responses, projects, "project_number"
    )
    decoded_responses = materialize_all(
        *(
            responses.decode_latest(project_responses, e).select(
                "request_key", "records"
            )
            for e in ("tasks", "task")
        )
    )
    return pipeline.build_task_set(*decoded_responses).select(
        *capacity.TASK_SET_COLUMNS
    )


def publish_capacity_plan(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = EXPORT_TIME_SETTINGS,
    output: str | None = None,
    file_format: str = "parquet",
    project_limit: int | None = None,
) -> DataFrame:
    """Run the full pipeline on raw API responses and publish the plan, watch list and variables."""
    raw_responses = Tables(spark, data_dir)["api_responses"]
    destination = Destination.at(spark, output, file_format)
    published = pipeline.run(raw_responses, destination, settings, project_limit)
    return published.plan.select(*capacity.PLAN_COLUMNS)
