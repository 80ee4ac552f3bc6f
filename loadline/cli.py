"""The command line: list the jobs, run one, plan from the live service, or follow a stream."""

from __future__ import annotations

import argparse
import inspect
import json
import os
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from loadline import catalog
from loadline.plans import live
from loadline.session import build_session
from loadline.settings import PlanSettings
from loadline.sinks.destination import FILE_FORMATS, Destination
from loadline.sources import fetch
from loadline.sources.tables import Tables
from loadline.streaming import answers, calls, entries

STREAMS = {
    "stream_time_entries": answers.TimeEntryFeed,
    "stream_task_set": answers.TaskSetFeed,
    "stream_client_estimates": entries.EstimateFeed,
    "stream_period_hours": entries.PeriodHoursFeed,
    "stream_endpoint_health": calls.EndpointHealthMonitor,
    "stream_fetch_runs": calls.FetchRunMonitor,
    "quota_stream": calls.QuotaMonitor,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _print_jobs()
    else:
        options.action(spark or build_session(options.master), options)


def _print_jobs() -> None:
    for area in catalog.AREAS:
        print(area)
        for name, job in catalog.jobs_of(area).items():
            print(f"  {name:<25} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = catalog.all_jobs()[options.job]
    params = inspect.signature(job).parameters
    option_values = {**vars(options), "settings": _build_plan_settings(options)}
    kwargs = {
        name: option_values[name]
        for name in params
        if option_values.get(name) is not None
    }
    result = job(spark, **kwargs)
    if options.output and "output" not in params:
        destination = Destination(
            spark, options.output, options.file_format or "parquet"
        )
        result = destination.replace(options.job, result)
    result.show()


def _refresh_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    config = json.loads(options.service.read_text())
    headers = {
        name: os.path.expandvars(value) for name, value in config["headers"].items()
    }
    service = fetch.ServiceConfig(
        config["addresses"],
        fetch.http_transport(headers),
        options.pause_seconds,
        options.lanes,
        config.get("account", fetch.ServiceConfig.account),
    )
    page_keys = config.get("pages", {})
    if not all(page_keys.get(endpoint) for endpoint in live.LIST_ENDPOINTS):
        raise SystemExit(
            f'{options.service} must list all "pages" of {" and ".join(live.LIST_ENDPOINTS)}'
        )
    rows = [
        (endpoint, page)
        for endpoint in live.LIST_ENDPOINTS
        for page in page_keys[endpoint]
    ]
    pages_df = spark.createDataFrame(rows, "endpoint string, request_key string")
    started_at = options.fetch_began or datetime.now(timezone.utc).replace(tzinfo=None)
    print(f"If this stops, resume it with --fetch-began {started_at.isoformat()}")
    destination = Destination(spark, options.output, options.file_format or "parquet")
    settings = _build_plan_settings(options)
    landing_dir = options.landing
    limit = options.project_limit
    run = live.refresh_and_publish(
        service, pages_df, destination, settings, landing_dir, started_at, limit
    )
    run.quota_status.orderBy("called_at", ascending=False).show(
        len(page_keys["report"])
    )
    run.published.stage_counts.show()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    stream_cls = STREAMS[options.stream]
    params = inspect.signature(stream_cls).parameters
    kwargs = {}
    if "lateness" in params:
        kwargs["lateness"] = options.lateness
    if "timesheets" in params:
        if not options.data_dir:
            raise SystemExit(
                f"{options.stream} needs --data, the folder that holds the timesheets"
            )
        kwargs["timesheets"] = Tables(spark, options.data_dir)["timesheets"]
    job = stream_cls(spark, options.output, **kwargs)
    if options.every:
        job.start(options.inbox, options.files_per_batch, processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(options.inbox, options.files_per_batch)
        job.result().show()


def _build_plan_settings(options: argparse.Namespace) -> PlanSettings:
    overrides = {
        field.name: getattr(options, field.name) for field in fields(PlanSettings)
    }
    return PlanSettings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parse_datetime = datetime.fromisoformat
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="where to run, such as local[8]; else as submitted"
    )

    planning_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    add = planning_parser.add_argument
    add("--as-of", type=parse_datetime, help="the clock of the run; default now")
    add("--lookback-days", type=int, help="how recent a project must be; default 365")
    add("--given-start", type=parse_datetime, help="the start of a period of your own")
    add("--given-end", type=parse_datetime, help="the last day of that period")
    add("--client-task-pattern", help="regular expression for task names to leave out")
    add("--hours-per-day", type=float, help="a person's hours on a workday; default 8")
    add("--period-hours", type=float, help="a person's hours in the period")
    add("--horizon-periods", type=int, help="how many periods to look ahead; default 6")
    add(
        "--project-limit",
        type=int,
        help="load tasks for only this many projects, as a trial",
    )
    add("--fetch-began", type=parse_datetime, help="when the fetch to resume began")
    add("--file-format", choices=FILE_FORMATS)

    parser = argparse.ArgumentParser(prog="loadline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser(
        "run", parents=[planning_parser], help="run a job over stored tables"
    )
    run.set_defaults(action=_run_job)
    add = run.add_argument
    add(
        "job",
        choices=catalog.all_jobs(),
        metavar="job",
        help="a name from `loadline list`",
    )
    add("--data", dest="data_dir", required=True, help="the folder of input tables")
    add("--output", help="the folder to write to; without it the result is only shown")
    add(
        "--holdout-start",
        type=parse_datetime,
        help="models learn from the work before this time",
    )
    add(
        "--lateness",
        type=_parse_minutes,
        help="minutes to wait for late calls; default all of them",
    )

    refresh = subparsers.add_parser(
        "refresh", parents=[planning_parser], help="fetch, plan and publish"
    )
    refresh.set_defaults(action=_refresh_plan)
    add = refresh.add_argument
    add(
        "--service",
        type=Path,
        required=True,
        help="JSON file of addresses, pages and headers",
    )
    add("--landing", required=True, help="the folder in which raw answers are kept")
    add("--output", required=True, help="the folder to publish to")
    add(
        "--lanes",
        type=int,
        default=1,
        help="how many requests may be under way at once",
    )
    add(
        "--pause-seconds",
        type=float,
        default=fetch.PAUSE_SECONDS,
        help="rest after each project",
    )

    follow = subparsers.add_parser(
        "follow", parents=[spark_parser], help="follow a folder as a stream"
    )
    follow.set_defaults(action=_run_stream)
    add = follow.add_argument
    add("stream", choices=STREAMS)
    add("--inbox", required=True, help="the folder in which new Parquet files arrive")
    add(
        "--output",
        required=True,
        help="the folder for the stream's checkpoint and tables",
    )
    add(
        "--data", dest="data_dir", help="the folder of input tables, for the timesheets"
    )
    add(
        "--every",
        help="keep running at an interval such as '1 minute'; else catch up and stop",
    )
    add("--files-per-batch", type=int, help="the most files to take into one batch")
    add(
        "--lateness",
        type=_parse_minutes,
        default="1440",
        help="minutes to wait for late calls",
    )
    return parser
