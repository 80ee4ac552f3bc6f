"""A directory of named output tables, with one snapshot per planning period."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from loadline.folders import new_checkpoint_path
from loadline.session import run_concurrently
from loadline.settings import Period

FILE_FORMATS = ("parquet", "csv")

# Spreadsheet-compatible CSV that preserves whitespace and embedded line breaks.
# Null is written as an empty field, and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Destination:
    """An output location with one directory per table, so each can be overwritten independently."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(f"file_format must be one of {FILE_FORMATS}")

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str | None, file_format: str = "parquet"
    ) -> Destination:
        """Create a destination at ``folder``, defaulting to a new path on shared storage."""
        return cls(spark, folder or new_checkpoint_path(spark, "output"), file_format)

    def replace(
        self, name: str, df: DataFrame, period: Period | None = None
    ) -> DataFrame:
        """Overwrite a table, or its snapshot for ``period``, and read back the result.

        The period's directory is overwritten directly, because dynamic partition overwrite would
        leave stale rows in place when the input is empty.
        """
        path = self._path(name, period)
        if self.file_format == "csv":
            serialized_df = df.withColumns(
                {c: F.to_json(c) for c in _get_nested_columns(df.schema)}
            )
            serialized_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
        else:
            df.write.mode("overwrite").parquet(path)
        return self._load(path, df.schema)

    def replace_all(
        self, tables: Mapping[str, DataFrame], period: Period | None = None
    ) -> dict[str, DataFrame]:
        """Run :meth:`replace` for several tables concurrently."""
        writes = [
            partial(self.replace, name, df, period) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def read(
        self, name: str, period: Period | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read a table or its snapshot for ``period``. CSV needs ``schema`` to restore types."""
        return self._load(self._path(name, period), schema)

    def read_snapshots(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read all snapshots of a table, partitioned by ``period_start`` and ``period_label``."""
        return self._load(f"{self.folder}/snapshots/{name}", schema)

    def _path(self, name: str, period: Period | None) -> str:
        if not re.fullmatch(r"[A-Za-z]\w*", name) or name == "snapshots":
            raise ValueError(f"{name!r} can't be the name of an output table")
        if period is None:
            return f"{self.folder}/{name}"
        partition_path = f"period_start={period.first_day}/period_label={period.label}"
        return f"{self.folder}/snapshots/{name}/{partition_path}"

    def _load(self, path: str, schema: StructType | None) -> DataFrame:
        if self.file_format == "parquet":
            return self.spark.read.load(path, "parquet", schema)
        # By default the reader parses empty strings as null, even when quoted. With a nullValue
        # sentinel that appears in no file, only unquoted empty fields are null.
        options = {**_CSV_OPTIONS, "nullValue": uuid.uuid4().hex}
        if schema is None:
            return self.spark.read.options(**options).csv(path)
        nested_cols = _get_nested_columns(schema)
        csv_schema = StructType()
        for field in schema:
            csv_schema.add(
                field.name, "string" if field.name in nested_cols else field.dataType
            )
        df = self.spark.read.options(**options).schema(csv_schema).csv(path)
        return df.withColumns(
            {c: F.from_json(c, schema[c].dataType) for c in nested_cols}
        )


def _get_nested_columns(schema: StructType) -> list[str]:
    """Return the array, map and struct columns, which must be serialized as JSON for CSV."""
    return [
        f.name
        for f in schema
        if isinstance(f.dataType, (ArrayType, MapType, StructType))
    ]
