"""Streaming upserts from API responses, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.folders import staged
from loadline.operators.joins import union_all
from loadline.plans import pipeline
from loadline.sinks.batch_store import BatchWriter, Table
from loadline.sources import records, responses, wire
from loadline.sources.responses import REQUEST_KEY_COLUMNS
from loadline.streaming.base import TableFeed

_TASK_ENDPOINTS = ("tasks", "task")
_VERSION_SCHEMA = """
    endpoint string, request_key string, fetched_at timestamp_ntz, response_id bigint"""

_EMPLOYEE_KEY_COLUMNS = ("employee_key",)
_EMPLOYEES = Table(
    "employees",
    f"employee_key string, {_VERSION_SCHEMA}",
    _EMPLOYEE_KEY_COLUMNS,
    bucketed_by=_EMPLOYEE_KEY_COLUMNS,
)
_ENTRIES = Table("time_entries", records.ENTRY_SCHEMA, _EMPLOYEES.keys, _EMPLOYEES)
_QUARANTINE = Table(
    "quarantine",
    f"{_VERSION_SCHEMA}, status int, reason string, elapsed_ms bigint, outcome string",
    bucketed_by=("response_id",),
)

# Each response's records are stored in the column named after its endpoint.
_RESPONSES = Table(
    "answers",
    f"{_VERSION_SCHEMA}, tasks {wire.list_type(wire.TASK_FIELDS)}, task {wire.list_type(wire.COMPLETION_FIELDS)}",
    REQUEST_KEY_COLUMNS,
    bucketed_by=("request_key",),
)
_PROJECTS = Table("projects", "source_project string", ("source_project",))
_TASK_SET = Table(
    "task_set",
    """source_project string, task_key string, project_number string, task_name string,
    user_name string, act_start timestamp_ntz, act_complete timestamp_ntz,
    plan_start timestamp_ntz, plan_complete timestamp_ntz, description string""",
    _PROJECTS.keys,
    _PROJECTS,
)


def _filter_newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming rows that are newer than the stored version or have no stored version.

    Both inputs must be unique by request.
    """
    existing_versions = existing.select(
        *REQUEST_KEY_COLUMNS, responses.version().alias("held")
    )
    is_newer = F.col("held").isNull() | (responses.version() > F.col("held"))
    return (
        incoming.join(existing_versions, list(REQUEST_KEY_COLUMNS), "left")
        .filter(is_newer)
        .drop("held")
    )


class TimeEntryFeed(TableFeed):
    """Maintain each employee's time entries from their latest valid timesheet response.

    The version is stored even for a response with no entries, so that an older, late-arriving
    response cannot restore deleted entries.
    """

    source, arrival = "api_responses", "fetched_at"
    tables = (_ENTRIES, _EMPLOYEES, _QUARANTINE)

    def prepare(self, stream: DataFrame) -> DataFrame:
        timesheets = stream.filter(F.col("endpoint") == "timesheet")
        return timesheets.withColumn("employee_key", F.col("request_key"))

    def apply(self, batch: DataFrame, write: BatchWriter) -> None:
        with staged(self.spark, responses.decode(batch, "timesheet")) as decoded:
            existing = self.store.read(
                _EMPLOYEES, only=decoded.select(*_EMPLOYEE_KEY_COLUMNS)
            )
            updates = _filter_newer_versions(
                responses.get_latest_valid(decoded), existing
            )
            invalid = responses.get_invalid_responses(decoded)
            quarantined = self.store.read(
                _QUARANTINE, only=invalid.select("response_id")
            )
            new_invalid = invalid.join(quarantined, "response_id", "anti")
            write(
                {
                    _EMPLOYEES: updates,
                    _ENTRIES: records.time_entries(updates),
                    _QUARANTINE: new_invalid,
                }
            )

    def quarantine(self) -> DataFrame:
        """Return one row per invalid timesheet response, with its ``outcome``."""
        return self.store.read(_QUARANTINE)


class TaskSetFeed(TableFeed):
    """Maintain project tasks, assignees and completions from the latest response per endpoint.

    A project's two responses can arrive arbitrarily far apart, which rules out a watermarked
    stream-stream join. They are stored in a table, and the project is rebuilt when either changes.
    """

    source, arrival = "api_responses", "fetched_at"
    tables = (_TASK_SET, _RESPONSES, _PROJECTS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("endpoint").isin(*_TASK_ENDPOINTS))

    def apply(self, batch: DataFrame, write: BatchWriter) -> None:
        decoded = union_all(
            responses.decode_latest(batch, endpoint).withColumnRenamed(
                "records", endpoint
            )
            for endpoint in _TASK_ENDPOINTS
        )
        with staged(self.spark, decoded) as incoming:
            existing = self.store.read(_RESPONSES, only=incoming.select("request_key"))
            (updates,) = write({_RESPONSES: _filter_newer_versions(incoming, existing)})
        changed_keys = updates.select("request_key").distinct()
        stored = self.store.read(_RESPONSES, only=changed_keys)
        merged = union_all(
            [updates, stored.join(updates, list(REQUEST_KEY_COLUMNS), "left_anti")]
        )
        write(
            {
                _PROJECTS: changed_keys.withColumnRenamed(
                    "request_key", "source_project"
                ),
                _TASK_SET: pipeline.build_task_set(
                    *(_to_decoded_responses(merged, e) for e in _TASK_ENDPOINTS)
                ),
            }
        )


def _to_decoded_responses(stored_responses: DataFrame, endpoint: str) -> DataFrame:
    """Convert one endpoint's stored responses to the decoded response format."""
    return stored_responses.filter(F.col("endpoint") == endpoint).withColumnRenamed(
        endpoint, "records"
    )
