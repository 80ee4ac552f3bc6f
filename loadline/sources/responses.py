"""Validate landed responses and select the latest valid one for each request.

A response is *valid* if its status is 200 and its body is JSON with an array at
``data.<endpoint>``. It is then a full snapshot for its key. The *current* response for a key is
the latest valid one, so a failed refetch never overwrites existing data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize
from loadline.operators.joins import lookup
from loadline.operators.ordering import first_per_group
from loadline.session import set_conf_defaults
from loadline.sources import bodies, wire
from loadline.sources.further import extract_unknown_fields

HTTP_OK = 200
REQUEST_KEY_COLUMNS = ("endpoint", "request_key")

_METADATA_COLUMNS = (
    "response_id",
    *REQUEST_KEY_COLUMNS,
    "status",
    "reason",
    "elapsed_ms",
    "fetched_at",
)
_BODY_IF_OK = f"if(status = {HTTP_OK}, body, NULL)"


def version() -> Column:
    """Return a sort key that orders a request's responses by fetch time, breaking ties by ID."""
    return F.struct("fetched_at", "response_id")


def has_failed() -> Column:
    """Check whether a request has no status (e.g. it timed out) or a status other than 200."""
    return ~F.col("status").eqNullSafe(HTTP_OK)


def is_valid_response() -> Column:
    """Check whether a decoded or inspected response is valid, i.e. a full snapshot for its key."""
    return F.col("record_count").isNotNull()


def decode(
    responses_df: DataFrame,
    endpoint: str,
    fields: Sequence[wire.Field] = (),
    beyond: Sequence[wire.Field] = (),
) -> DataFrame:
    """Parse each response of an endpoint once with its schema. Malformed bodies never fail the job.

    ``body`` is replaced by ``records``, ``record_count`` and ``outcome``. ``fields`` overrides the
    endpoint's full schema. If a schema is passed as ``beyond``, a second parse adds ``further``,
    holding the record and child fields outside that schema. That parse is pruned if unused.
    """
    records_expr = bodies.records(
        _BODY_IF_OK, endpoint, fields or wire.RECORD_FIELDS[endpoint]
    )
    parsed_df = _parse_once(
        responses_df.filter(F.col("endpoint") == endpoint), records_expr, "records"
    )
    if beyond:
        parsed_df = parsed_df.selectExpr(
            "*", f"{extract_unknown_fields('body', endpoint, beyond)} AS further"
        )
    is_valid_json = bodies.is_valid_json(bodies.parse_body("body"))
    return _with_outcome(parsed_df, "bigint(array_size(records))", is_valid_json)


def inspect(responses_df: DataFrame) -> DataFrame:
    """Like :func:`decode`, but parse all endpoints without a schema into a ``document`` column."""
    parsed_df = _parse_once(responses_df, bodies.parse_body(_BODY_IF_OK), "document")
    is_valid_json = bodies.is_valid_json("document")
    count_expr = bodies.record_count("document", "endpoint")
    return _with_outcome(
        parsed_df, f"if({is_valid_json}, {count_expr}, NULL)", is_valid_json
    )


def _parse_once(responses_df: DataFrame, parse_expr: str, output_col: str) -> DataFrame:
    set_conf_defaults(
        responses_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    # Predicate pushdown would duplicate the parse expression for a filter on a plain column.
    # Filters on a generator's output are not pushed down.
    return responses_df.selectExpr("*", f"explode(array({parse_expr})) AS {output_col}")


def _with_outcome(
    parsed_df: DataFrame, count_expr: str, is_valid_json: str
) -> DataFrame:
    outcome_expr = f"""
        CASE WHEN record_count IS NOT NULL THEN 'good'
            WHEN status IS DISTINCT FROM {HTTP_OK} THEN 'http_error'
            WHEN {is_valid_json} THEN 'wrong_shape'
            ELSE 'malformed_json' END"""
    counted_df = parsed_df.selectExpr("*", f"{count_expr} AS record_count")
    return counted_df.selectExpr("* EXCEPT (body)", f"{outcome_expr} AS outcome")


def get_valid_responses(decoded_df: DataFrame) -> DataFrame:
    """Return all valid responses, including superseded ones, deduplicated by ``response_id``."""
    return first_per_group(
        decoded_df.filter(is_valid_response()), ["response_id"], ["fetched_at"]
    )


def get_latest_valid(decoded_df: DataFrame) -> DataFrame:
    """Return the latest valid decoded response for each request."""
    return first_per_group(
        decoded_df.filter(is_valid_response()), REQUEST_KEY_COLUMNS, _newest_first()
    )


def decode_latest(
    responses_df: DataFrame,
    endpoint: str,
    fields: Sequence[wire.Field] = (),
    beyond: Sequence[wire.Field] = (),
) -> DataFrame:
    """Decode one endpoint's responses and return the latest valid one for each request."""
    is_ok_with_key = (F.col("status") == HTTP_OK) & F.col("request_key").isNotNull()
    return get_latest_valid(
        decode(responses_df.filter(is_ok_with_key), endpoint, fields, beyond)
    )


def compact_responses(decoded_df: DataFrame, is_required: Column) -> DataFrame:
    """Reduce decoded responses to the metadata and payloads that a run needs, in a single pass.

    Each response gets a metadata row without its records. The latest valid response of each request
    matching ``is_required`` gets a second row with its records, flagged ``is_answer``. Partitions
    are ordered by that flag, so the two row types can be written separately without another sort.
    """
    is_answer = F.col("is_answer")
    payload_cols = {"records", "further"} & set(decoded_df.columns)
    answer_flags = F.when(
        is_valid_response() & is_required, F.lit([False, True])
    ).otherwise(F.lit([False]))
    exploded_df = (
        decoded_df.withColumn("is_answer", F.explode(answer_flags))
        .withColumns({name: F.when(is_answer, F.col(name)) for name in payload_cols})
        .withColumn("rivals", F.when(~is_answer, F.col("response_id")))
    )
    return first_per_group(
        exploded_df, ["is_answer", *REQUEST_KEY_COLUMNS, "rivals"], _newest_first()
    ).drop("rivals")


def _newest_first() -> list[Column]:
    return [F.desc("fetched_at"), F.desc("response_id")]


def get_invalid_responses(decoded_df: DataFrame) -> DataFrame:
    """Return the distinct invalid responses, with the failure type in ``outcome``."""
    return (
        decoded_df.filter(~is_valid_response())
        .select(*_METADATA_COLUMNS, "outcome")
        .distinct()
    )


def get_outcomes(responses_df: DataFrame) -> DataFrame:
    """Return the metadata, ``outcome`` and ``record_count`` of each distinct response."""
    return (
        inspect(responses_df)
        .select(*_METADATA_COLUMNS, "outcome", "record_count")
        .distinct()
    )


def scan(responses_df: DataFrame) -> DataFrame:
    """Return :func:`get_outcomes`, flagging each request's latest valid response ``is_current``."""
    outcomes_df = materialize(get_outcomes(responses_df))
    latest_df = (
        outcomes_df.filter(is_valid_response())
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(F.max(version()).alias("newest"))
    )
    return (
        lookup(outcomes_df, latest_df, REQUEST_KEY_COLUMNS)
        .withColumn(
            "is_current", F.col("response_id").eqNullSafe(F.col("newest.response_id"))
        )
        .drop("newest")
    )
