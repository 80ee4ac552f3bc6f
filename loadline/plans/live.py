"""Live runs: fetch from the API, log calls and quota status, then build and publish the plan."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.functions.aggregates import total
from loadline.plans import pipeline
from loadline.reports import quota
from loadline.settings import PlanSettings
from loadline.sinks.destination import Destination
from loadline.sources import call_log, fetch, responses
from loadline.sources.responses import REQUEST_KEY_COLUMNS

LIST_ENDPOINTS = ("employee", "report")


@dataclass(frozen=True)
class LiveRun:
    """Result of a live run: published output, fetched responses, full call log and quota status."""

    published: pipeline.PublishedRun
    fetched: DataFrame
    call_log: DataFrame
    quota_status: DataFrame

    def requests(self) -> DataFrame:
        """Return one row per request in the run, with its quota status or its plan totals."""
        plan_totals = self.published.plan.groupBy(
            F.lit("tasks").alias("endpoint"),
            F.col("source_project").alias("request_key"),
        ).agg(
            F.count("*").alias("plan_rows"), total("estimate").alias("estimate_total")
        )
        quota_cols = ("calls", "remaining", "overloaded", "retry_at")
        total_cols = [
            F.when(F.col("endpoint") == "tasks", F.coalesce(name, F.lit(0))).alias(name)
            for name in ("plan_rows", "estimate_total")
        ]
        return (
            call_log.join_request_outcomes(
                self.call_log, responses.get_outcomes(self.fetched)
            )
            .join(self.quota_status.select("call_id", *quota_cols), "call_id", "left")
            .join(plan_totals, list(REQUEST_KEY_COLUMNS), "left")
            .select(
                *REQUEST_KEY_COLUMNS,
                "status",
                "outcome",
                "called_at",
                *quota_cols,
                *total_cols,
            )
        )


def refresh(
    service: fetch.ServiceConfig,
    pages: DataFrame,
    landing_dir: str,
    settings: PlanSettings,
    started_at: datetime,
) -> DataFrame:
    """Fetch both list endpoints, then their dependent requests, and return all stored responses.

    ``pages`` must hold the ``endpoint`` and ``request_key`` of every page of both lists, because a
    response does not indicate whether more pages follow. ``started_at`` is when this fetch first
    started, in UTC. To resume an interrupted fetch, call this again with the same timestamp:
    requests completed since then are skipped.
    """
    pages = pages.select(*REQUEST_KEY_COLUMNS).distinct()
    if set(pages.agg(F.collect_set("endpoint")).first()[0]) != set(LIST_ENDPOINTS):
        raise ValueError(
            f"pages must name every page of {' and '.join(LIST_ENDPOINTS)}, and nothing else"
        )
    raw_responses = fetch.fetch(pages, service, landing_dir)
    pending = fetch.get_pending_requests(
        pipeline.get_required_requests(raw_responses, settings),
        raw_responses,
        started_at,
    )
    return fetch.fetch_in_batches(pending, service, landing_dir)


def refresh_and_publish(
    service: fetch.ServiceConfig,
    pages: DataFrame,
    destination: Destination,
    settings: PlanSettings | None = None,
    landing_dir: str | None = None,
    started_at: datetime | None = None,
    project_limit: int | None = None,
) -> LiveRun:
    """Run :func:`refresh`, then publish the plan. Without ``settings``, plan as of the current time.

    Every request is appended to ``api_calls`` in the destination. The ``quota_status`` table there
    records the account's quota usage for each report request, from this run or an earlier one; it
    is informational and never blocks a request. Raw responses are stored in ``landing_dir``, which
    defaults to a subdirectory of the destination.
    """
    settings = settings or PlanSettings()
    started_at = started_at or datetime.now(timezone.utc).replace(tzinfo=None)
    raw_responses = refresh(
        service,
        pages,
        landing_dir or f"{destination.folder}/landing",
        settings,
        started_at,
    )
    log = call_log.log_calls(
        raw_responses, service.account, f"{destination.folder}/api_calls"
    )
    quota_status = destination.replace(
        "quota_status", quota.quota_status(quota.get_quota_calls(log))
    )
    published = pipeline.run(raw_responses, destination, settings, project_limit)
    return LiveRun(published, fetch.since(raw_responses, started_at), log, quota_status)
