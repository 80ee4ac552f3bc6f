"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and shard raw documents.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
but the last return the five ``documents`` columns unchanged; any other columns are dropped,
regardless of name. All columns are nullable, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.llm.decontamination import find_contamination
from loadline.llm.documents import (
    DOCUMENT_COLUMNS,
    read_table,
    text_or_empty,
    materialize_and_clean_shuffles,
)
from loadline.llm.jobs import NUM_SHARDS, weights_in_turn
from loadline.llm.mixing import mix_sources
from loadline.llm.near_duplicates import drop_near_duplicates
from loadline.llm.quality import fit_log_ratios_to_labels, evaluate_quality
from loadline.llm.sharding import shard_documents
from loadline.llm.words import word_count


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or classified as low quality."""
    log_ratios = fit_log_ratios_to_labels(docs, read_table(spark, sf_dir, "labels"))
    scored_df = evaluate_quality(docs.select(*DOCUMENT_COLUMNS), log_ratios)
    return scored_df.filter("kept").select(*DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at a 0.8 similarity threshold. Documents with no words are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at a 5% benchmark word overlap threshold. Documents with no words are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(docs.select(*DOCUMENT_COLUMNS), benchmark)
    return flagged_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to the target mix, dropping those with no words."""
    sized_df = docs.select(*DOCUMENT_COLUMNS, word_count(text_or_empty()).alias("size"))
    return (
        mix_sources(sized_df, weights_in_turn)
        .whole_documents()
        .select(*DOCUMENT_COLUMNS)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row, including duplicates and null texts."""
    return shard_documents(docs.select(*DOCUMENT_COLUMNS), NUM_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs
