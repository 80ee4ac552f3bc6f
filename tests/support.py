"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadline.sources.tables import SCHEMAS


def get_shared_data_dir(scale: str) -> str:
    """Return the directory containing the shared test tables for the given scale."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"set TEST_DATA_DIR to the folder that holds {scale}")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _to_arrow_table(
    schema: str, rows: Iterable[Mapping[str, Any] | Sequence[Any]]
) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is DDL or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def read_rows(data_dir: str, table: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_rows(path: Path, table: str, rows: Iterable) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table], rows), path)


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_response(
    response_id: int,
    endpoint: str,
    request_key: str,
    body: list | str | None,
    fetched_at: str = "2024-03-01",
    status: int | None = 200,
) -> dict[str, Any]:
    """Build an API response row. A list body gets a JSON envelope; text is used unchanged."""
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "request_key": request_key,
        "status": status,
        "fetched_at": at(fetched_at),
        "body": (
            json.dumps({"data": {endpoint: body}}) if isinstance(body, list) else body
        ),
    }


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def assert_same_rows(actual: Any, expected: Any) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(a: Any, b: Any) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual_rows = sorted(collect_rows(actual), key=sort_key)
    expected_rows = sorted(collect_rows(expected), key=sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(actual, expected)


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as text. After a collect, this is the final executed plan."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_exchange_rows(
    result: DataFrame, exchange_pattern: str = "Shuffle|Broadcast"
) -> int:
    """Execute the DataFrame and return the approximate total row count of matching exchanges."""
    result.collect()
    explain = result.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(result._jdf.queryExecution(), "formatted")
    row_counts = re.findall(
        rf"(?:{exchange_pattern})QueryStage \(\d+\), Statistics\(.*rowCount=([^)]+)\)",
        plan,
    )
    return int(sum(map(float, row_counts)))


def scanned_rows(result: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows read from Parquet files."""

    def count_scan_rows(node: Any) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_scan_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_scan_rows(node.plan())
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(count_scan_rows(children.apply(n)) for n in range(children.size()))

    result.collect()
    return count_scan_rows(result._jdf.queryExecution().executedPlan())
