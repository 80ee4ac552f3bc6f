"""Fetch raw API responses for a DataFrame of requests.

Throughput is bound by the API rate limit, not by the cluster. Requests therefore run in a fixed
number of partitions (``lanes``) that share the limit: the more partitions, the longer each sleeps.
"""

from __future__ import annotations

import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.folders import materialize, materialize_with_metrics
from loadline.functions.times import time_literal
from loadline.operators.joins import union_all
from loadline.sources import responses
from loadline.sources.responses import REQUEST_KEY_COLUMNS
from loadline.sources.tables import SCHEMAS

TransportResponse = tuple[int | None, str | None, str | None]
Transport = Callable[[Mapping[str, Any]], TransportResponse]

PROJECT_ENDPOINTS = ("task", "tasks")

# Delay after each project, to stay within the API rate limit.
PAUSE_SECONDS = 2.8

# Each batch is a Spark job that reruns `prepare`. That overhead is only negligible when throttled.
MAX_UNTHROTTLED_BATCHES = 8

# The API returns this status for former employees. It is not retryable.
FORMER_EMPLOYEE_STATUS = 400

LANDED_SCHEMA = f"{SCHEMAS['api_responses']}, address string"

# Bodies vary widely in size, so Arrow batches are flushed by size rather than by row count.
_CHARACTERS_PER_BATCH = 4_000_000

_RESPONSE_SCHEMA = """
    endpoint string, request_key string, status int, reason string, elapsed_ms bigint,
    fetched_at timestamp_ntz, body string, address string"""


@dataclass(frozen=True)
class ServiceConfig:
    """Connection and throttling settings for the API.

    Attributes:
        addresses: URL template per endpoint; ``{key}`` is the placeholder for the request key.
        transport: Sends one request on an executor. It receives the request's columns, including
            ``address``, and returns the status, reason and body.
        pause_seconds: Delay after each project, across all partitions combined. Set to 0 to
            disable throttling.
        lanes: Maximum number of concurrent requests. Defaults to one, or one per core when
            unthrottled. A throttled fetch never exceeds the request rate of a single partition.
        account: The account that the requests are charged to, for the call log.
        prepare: Adds any columns that the transport needs to the requests DataFrame.
    """

    addresses: Mapping[str, str]
    transport: Transport
    pause_seconds: float = PAUSE_SECONDS
    lanes: int | None = None
    account: str = "default"
    prepare: Callable[[DataFrame], DataFrame] = lambda requests: requests


def http_transport(
    headers: Mapping[str, str], timeout_seconds: float = 60.0
) -> Transport:
    """Return a transport that sends GET requests with the given headers, such as access tokens."""

    def get(request: Mapping[str, Any]) -> TransportResponse:
        http_request = urllib.request.Request(request["address"])
        for name, value in headers.items():
            # Tokens must not be forwarded to another host on a redirect.
            http_request.add_unredirected_header(name, value)
        try:
            response = urllib.request.urlopen(http_request, timeout=timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return (
                response.status,
                response.reason,
                response.read().decode("utf-8-sig", "replace"),
            )

    return get


def build_required_requests(employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Build distinct requests for each employee's timesheets and each project's two task lists."""
    timesheet_requests = employees.select(
        F.lit("timesheet").alias("endpoint"), F.col("employee_key").alias("request_key")
    )
    task_requests = projects.select(
        F.explode(F.lit(list(PROJECT_ENDPOINTS))).alias("endpoint"),
        F.col("project_number").alias("request_key"),
    )
    return (
        union_all([timesheet_requests, task_requests])
        .filter(F.col("request_key").isNotNull())
        .distinct()
    )


def get_pending_requests(
    required_df: DataFrame, landed_df: DataFrame, started_at: datetime
) -> DataFrame:
    """Return the required requests still pending in the fetch that began at ``started_at``.

    A request is complete once it gets a valid response or ``FORMER_EMPLOYEE_STATUS``. ``attempts``
    and ``last_status`` describe the attempts so far, and ``has_older`` flags whether a valid
    response from an earlier fetch is available as a fallback.
    """
    is_attempt = F.col("fetched_at") >= time_literal(started_at)
    is_terminal = responses.is_valid_response() | F.col("status").eqNullSafe(
        FORMER_EMPLOYEE_STATUS
    )
    progress_df = (
        responses.get_outcomes(landed_df)
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            F.count_if(is_attempt).alias("attempts"),
            F.max_by("status", F.when(is_attempt, responses.version())).alias(
                "last_status"
            ),
            F.bool_or(is_attempt & is_terminal).alias("settled"),
            F.bool_or(~is_attempt & responses.is_valid_response()).alias("has_older"),
        )
    )
    return (
        required_df.join(progress_df, list(REQUEST_KEY_COLUMNS), "left")
        .fillna({"attempts": 0, "settled": False, "has_older": False})
        .filter(~F.col("settled"))
        .select(*REQUEST_KEY_COLUMNS, "attempts", "last_status", "has_older")
    )


def compute_response_ages(
    required_df: DataFrame, landed_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the age at ``as_of`` of each required request's latest valid response.

    This is the response that the plan uses. ``answered_at`` is null if there is none, and the age
    is negative if it was fetched on a later day. ``last_tried_at`` is later than ``answered_at``
    if a subsequent attempt failed.
    """
    fetch_times_df = (
        responses.inspect(landed_df)
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            F.max(F.when(responses.is_valid_response(), F.col("fetched_at"))).alias(
                "answered_at"
            ),
            F.max("fetched_at").alias("last_tried_at"),
        )
    )
    age_days = F.datediff(time_literal(as_of), "answered_at")
    return required_df.join(
        fetch_times_df, list(REQUEST_KEY_COLUMNS), "left"
    ).withColumn("age_days", age_days)


def fetch(requests: DataFrame, service: ServiceConfig, landing: str) -> DataFrame:
    """Send the requests, append the raw responses to ``landing``, and return that table.

    A request that raises is recorded with a null status and the error as its reason. Responses are
    written before parsing, so a decoding bug never requires a refetch. If a task fails, Spark
    retries the partition's requests and only the retry's responses are written. Times are in UTC.
    """
    spark = requests.sparkSession
    lanes = _get_fetch_parallelism(spark, service)
    responses_df = (
        _with_urls(service.prepare(requests), service.addresses)
        .repartition(lanes, "request_key")
        .sortWithinPartitions("request_key", "endpoint")
        .mapInArrow(
            _make_partition_fetcher(service.transport, service.pause_seconds, lanes),
            _RESPONSE_SCHEMA,
        )
    )
    response_id = F.xxhash64(*REQUEST_KEY_COLUMNS, "fetched_at").alias("response_id")
    responses_df.select(response_id, "*").write.mode("append").partitionBy(
        "endpoint"
    ).parquet(landing)
    return read_landed(spark, landing)


def fetch_in_batches(
    requests: DataFrame,
    service: ServiceConfig,
    landing: str,
    requests_per_lane: int = 200,
) -> DataFrame:
    """Run :func:`fetch` in separately committed batches, so an interruption loses at most one.

    An unthrottled fetch uses larger batches rather than exceed ``MAX_UNTHROTTLED_BATCHES``.
    """
    spark = requests.sparkSession
    materialized_df, metrics = materialize_with_metrics(requests, requests=F.count("*"))
    num_batches = math.ceil(
        metrics["requests"]
        / (requests_per_lane * _get_fetch_parallelism(spark, service))
    )
    if not service.pause_seconds:
        num_batches = min(num_batches, MAX_UNTHROTTLED_BATCHES)
    key_bucket = F.pmod(F.xxhash64("request_key"), num_batches)
    batched_df = materialized_df.withColumn("_wave", key_bucket)
    if num_batches > 2:
        # Partitioning by batch means the requests are scanned twice in total, not once per batch.
        batched_df = materialize(batched_df, partition_by=["_wave"])
    for batch_id in range(num_batches):
        # The key predicate is also pushed down to any table that `prepare` joins on that key.
        is_in_batch = (F.col("_wave") == batch_id) & (key_bucket == batch_id)
        fetch(batched_df.filter(is_in_batch).drop("_wave"), service, landing)
    return read_landed(spark, landing)


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """Read all responses in ``landing``. Filtering on ``endpoint`` prunes partitions."""
    return spark.read.schema(LANDED_SCHEMA).parquet(landing)


def since(landed_df: DataFrame, started_at: datetime) -> DataFrame:
    """Return the responses fetched at or after ``started_at``."""
    return landed_df.filter(F.col("fetched_at") >= time_literal(started_at))


def _get_fetch_parallelism(spark: SparkSession, service: ServiceConfig) -> int:
    return service.lanes or (
        1 if service.pause_seconds else spark.sparkContext.defaultParallelism
    )


def _with_urls(requests: DataFrame, url_templates: Mapping[str, str]) -> DataFrame:
    template_map = F.create_map(
        *(F.lit(part) for pair in url_templates.items() for part in pair)
    )
    missing_template_error = F.raise_error(
        F.concat(F.lit("no address template for endpoint "), "endpoint")
    )
    template = F.coalesce(
        F.try_element_at(template_map, "endpoint"), missing_template_error
    )
    encoded_key = F.replace(F.url_encode("request_key"), F.lit("+"), F.lit("%20"))
    return requests.withColumn(
        "address", F.replace(template, F.lit("{key}"), encoded_key)
    )


def _make_partition_fetcher(
    transport: Transport, pause_seconds: float, lanes: int
) -> Callable:
    """Return a closure that fetches one partition and runs on executors without this package."""
    last_project_endpoint = max(PROJECT_ENDPOINTS)
    schema = pa.schema(
        {
            "endpoint": pa.string(),
            "request_key": pa.string(),
            "status": pa.int32(),
            "reason": pa.string(),
            "elapsed_ms": pa.int64(),
            "fetched_at": pa.timestamp("us"),
            "body": pa.string(),
            "address": pa.string(),
        }
    )

    def send_request(request: dict[str, Any]) -> dict[str, Any]:
        start_time = time.monotonic()
        try:
            status, reason, body = transport(request)
        except Exception as error:
            status, reason, body = None, f"{type(error).__name__}: {error}", None
        return {
            **request,
            "status": status,
            "reason": reason,
            "elapsed_ms": int(1000 * (time.monotonic() - start_time)),
            "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
            "body": body,
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Stagger partition start times and delay each request so partitions share the rate limit.
        buffer = []
        buffered_chars = 0
        delay_seconds = TaskContext.get().partitionId() * pause_seconds
        for request in (request for batch in batches for request in batch.to_pylist()):
            if pause_seconds:
                time.sleep(delay_seconds)
            buffer.append(send_request(request))
            delay_seconds = (lanes - 1) * buffer[-1]["elapsed_ms"] / 1000
            buffered_chars += len(buffer[-1]["body"] or "") + len(request["address"])
            if buffered_chars > _CHARACTERS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_chars = [], 0
            if pause_seconds and request["endpoint"] == last_project_endpoint:
                time.sleep(lanes * pause_seconds)
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return fetch_partition
