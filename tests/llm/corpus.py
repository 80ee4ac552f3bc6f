"""Small synthetic test corpora generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

SYLLABLES = "ba ko mi su ten ra lo vi dé nu pa zo ße chi ar el".split()
SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
}
# Names that operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """key row size score kept hits item_ids removed spans labels n_words shard slot
    taken target node position count words start _digest offset held_out""".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "x",
    "two words",
    "TWO   Words",
    "ÀÉ İ ẞ Σ K    a  \u0085 \x1c \x00 😀 日本語 、 ×, ÷. é, don't",
    "same " * 300,
    "a\r\nb\r\na\r\nb\r\n \n \n",
    "#*$%&|<> <|endoftext|>  <|endoftext|> ...,,,",
]


def generate_text(seed: int, num_words: int, per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    lines = (
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )
    return "\n".join(line.capitalize() + "." for line in lines)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit_index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, empty and very long texts, and duplicate texts, IDs and rows."""
    benchmark_texts = [
        generate_text(900, 30),
        generate_text(901, 13),
        "Zebra crossing!",
        None,
        "?!",
    ]
    texts = [generate_text(seed, 40 + 7 * seed) for seed in range(30)]
    texts += EDGE_CASE_TEXTS + [
        generate_text(100, 30_000),
        texts[3],
        texts[3],
        texts[4].upper(),
    ]
    texts += [apply_random_edits(texts[29], seed, seed) for seed in range(1, 7)]
    texts += [
        f"{texts[0]}\n{benchmark_texts[0]}",
        f"{generate_text(101, 400)} {benchmark_texts[1].upper()}",
        f"{generate_text(102, 20)} zebra, CROSSING",
        f"{generate_text(103, 30)}\nUnder the MIT License; CC BY-NC cc-by-nc. Apache License, Version 2.0",
        " | ".join(generate_text(104, 900).split()),
    ]
    rows = [
        (3 * index - 6, text, "en", f"s{index % 4}", 1)
        for index, text in enumerate(texts)
    ]
    rows += [rows[5], rows[5], (rows[6][0], generate_text(105, 50), None, None, None)]
    rows += [
        (None, texts[7], None, "É", None),
        (None, generate_text(106, 60), "en", None, 1),
        (None,) * 5,
    ]
    labels = [(row[0], 1, 0) for row in rows[:30]] + [
        (117, 1, None),
        (None, 1, 0),
        (0, None, 1),
    ]
    benchmark = [
        *zip((10, 9, 200, 3, 4), benchmark_texts),
        (10, benchmark_texts[0]),
        (None, benchmark_texts[1]),
    ]
    return {"documents": rows, "benchmark": benchmark, "labels": labels}


def write_corpus(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the three tables to ``data_dir``, adding extra columns to expose name collisions."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        for extra_column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                extra_column, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
