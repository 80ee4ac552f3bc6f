"""Random-access storage for a tokenized corpus, compressed with one Re-Pair grammar per shard.

A store is a directory of two Parquet tables, written and committed by Spark:

``shards``
    One row per shard, in ascending ``doc_id`` order: the ``shard`` id, its ``doc_ids`` and their
    ``n_tokens``, and the four arrays of its :class:`~loadline.llm.pair_grammar.Grammar` as
    little-endian bytes. Symbols are ``symbol_bytes`` wide; token ids and expansion lengths are
    four bytes wide.
``index``
    The global token offset, ``start``, of each ``shard``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadline.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    ship_package_to_workers,
    split_batches,
    find_true_runs,
)
from loadline.llm.documents import select_key_and_text
from loadline.llm.pair_grammar import Grammar, compress
from loadline.llm.tokenizing import encoder_for
from loadline.operators.ordering import with_offsets
from loadline.session import get_parallelism

_SHARD_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "n_tokens": pa.list_(pa.int64()),
        "symbol_bytes": pa.int32(),
        **dict.fromkeys(Grammar._fields, pa.binary()),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Rows are megabytes in size, so the Parquet writer must check its buffer size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 4 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new store.

    A shard holds up to ``shard_bytes`` of text, or a single longer text, and each task processes
    one shard at a time. A null or empty text is stored as just ``end_id``. Null document ids sort
    first, texts that share an id are ordered by hash, and duplicate rows are preserved. Empty input
    produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package_to_workers(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    (
        select_key_and_text(docs)
        .repartitionByRange(get_parallelism(spark), "key")
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_encode_shards, definition, end_id, shard_bytes),
            from_arrow_schema(_SHARD_SCHEMA),
        )
        .withColumn("shard", F.monotonically_increasing_id())
        .write.options(**_LARGE_ROW_WRITE_OPTIONS)
        .parquet(f"{path}/shards")
    )
    total_tokens = F.aggregate(
        "n_tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    shard_totals = spark.read.parquet(f"{path}/shards").select(
        "shard", total_tokens.alias("total")
    )
    index = with_offsets(shard_totals, [], ["shard"], F.col("total"))
    index.select("shard", F.col("offset").alias("start")).write.parquet(f"{path}/index")


def read_tokens(
    spark: SparkSession, path: str, selected_docs: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or decode only those whose ``doc_id`` is in ``selected_docs``.

    Returns ``doc_id``, the global token offset ``start``, ``n_tokens``, and the token ``ids`` as
    little-endian unsigned 32-bit integers.
    """
    ship_package_to_workers(spark)
    shards, index = (
        spark.read.parquet(f"{path}/{name}") for name in ("shards", "index")
    )
    if selected_docs is None:
        index = index.withColumn("places", F.lit(None).cast("array<int>"))
    else:
        doc_positions = (
            shards.select("shard", F.posexplode("doc_ids").alias("place", "doc_id"))
            .join(selected_docs.select("doc_id"), "doc_id", "left_semi")
            .groupBy("shard")
            .agg(F.collect_list("place").alias("places"))
        )
        index = index.join(doc_positions, "shard")
    return shards.join(index, "shard").mapInArrow(
        _decode_shards, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _encode_shards(
    definition: Broadcast,
    end_id: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, shard_bytes):
        token_ids, offsets = encoder_for(definition.value).encode(batch["text"])
        grammar = compress(np.insert(token_ids, offsets[1:], end_id))
        shard = {
            "doc_ids": batch["key"].field("doc_id").to_pylist(),
            "n_tokens": (np.diff(offsets) + 1).tolist(),
            "symbol_bytes": grammar.sequence.itemsize,
            **{name: array.tobytes() for name, array in grammar._asdict().items()},
        }
        yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)


def _decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        symbol_dtype = f"<u{shard['symbol_bytes']}"
        dtypes = {
            "alphabet": "<u4",
            "rules": symbol_dtype,
            "lengths": "<u4",
            "sequence": symbol_dtype,
        }
        grammar = Grammar(
            **{name: np.frombuffer(shard[name], dtypes[name]) for name in dtypes}
        )
        offsets = lengths_to_offsets(shard["n_tokens"])
        is_selected = np.full(len(offsets) - 1, shard["places"] is None)
        is_selected[shard["places"] or []] = True
        for start, stop in zip(*find_true_runs(is_selected)):
            run_offsets = offsets[start : stop + 1]
            token_ids = to_binary_array(
                grammar.extract(run_offsets[0], run_offsets[-1]),
                4 * (run_offsets - run_offsets[0]),
            )
            columns = [
                shard["doc_ids"][start:stop],
                shard["start"] + run_offsets[:-1],
                np.diff(run_offsets),
            ]
            yield pa.record_batch(
                [*columns, token_ids.cast(pa.binary())], schema=_DOCUMENT_SCHEMA
            )
