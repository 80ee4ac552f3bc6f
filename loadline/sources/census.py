"""Profile the fields in API responses to detect schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.operators.joins import lookup
from loadline.sources import bodies
from loadline.sources.responses import inspect, is_valid_response

# Emits the field itself and, if it is an array, the fields of its objects (one level deep).
_FLATTENED_FIELDS_SQL = f"""
    array(struct(field, value)) || coalesce(
        transform(
            flatten(transform(array_compact({bodies.parse_object_array("value")}), item -> map_entries(item))),
            child -> struct(field || '.' || child.key AS field, child.value AS value)
        ),
        array()
    )"""


def profile_fields(responses_df: DataFrame) -> DataFrame:
    """Profile valid responses by endpoint, field and JSON type, including undeclared fields.

    Fields of objects in a record's arrays are named ``array.field``. Duplicate responses count
    once: their counts are divided by the number of copies, which avoids shuffling the bodies.
    """
    valid_df = inspect(responses_df).filter(is_valid_response())
    response_cols = ["response_id", "endpoint", "fetched_at"]
    records_expr = bodies.record_list("document", "endpoint")
    field_counts_df = (
        valid_df.selectExpr(*response_cols, f"explode({records_expr}) AS record")
        .selectExpr(*response_cols, "explode(record) AS (field, value)")
        .selectExpr(*response_cols, f"inline({_FLATTENED_FIELDS_SQL})")
        .groupBy(*response_cols, "field", F.expr(bodies.kind("value")).alias("kind"))
        .count()
    )
    copy_counts_df = responses_df.groupBy("response_id").agg(
        F.count("*").alias("copies")
    )
    return (
        lookup(field_counts_df, copy_counts_df, ["response_id"])
        .groupBy("endpoint", "field", "kind")
        .agg(
            F.sum(F.expr("count DIV copies")).alias("occurrences"),
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
