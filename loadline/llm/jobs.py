"""Jobs that run each corpus operator with production settings and report one row per document.

Each job takes a session and a directory containing ``documents.parquet``. Two of them also read
``benchmark.parquet`` (``item_id``, ``text``) or ``labels.parquet`` (``doc_id``, ``quality``,
``toxic``). Where an operator returns texts or ids, the report shows a digest of them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.folders import new_checkpoint_path
from loadline.llm.decontamination import find_contamination
from loadline.llm.documents import read_table, text_or_empty
from loadline.llm.language_model import score_documents, train_language_model
from loadline.llm.licence_templates import TEMPLATES
from loadline.llm.licences import scan_licences
from loadline.llm.line_runs import delete_repeated_runs
from loadline.llm.mixing import mix_sources
from loadline.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from loadline.llm.quality import fit_log_ratios_to_labels, evaluate_quality
from loadline.llm.repeated_passages import remove_repeated_passages
from loadline.llm.sharding import shard_documents
from loadline.llm.token_store import read_tokens, write_tokens
from loadline.llm.words import word_count

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
NUM_SHARDS = 8
# Phrases whose exact matches the licence report counts and locates.
BASE_PHRASES = ("under the MIT License", "Apache License, Version 2", "CC BY-NC")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document names or quotes, and the positions of the base phrases."""
    base_template_ids = [
        index for index, (_, phrase) in enumerate(TEMPLATES) if phrase in BASE_PHRASES
    ]
    base_spans = F.filter(
        "spans",
        lambda span: span["verbatim"] & span["template"].isin(base_template_ids),
    )
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size(base_spans).alias("n_base"),
        F.array_min(base_spans["start"]).alias("first_word"),
        F.array_max(base_spans["start"]).alias("last_word"),
        F.concat_ws(",", F.sort_array(F.array_distinct(base_spans["label"]))).alias(
            "base_labels"
        ),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )


def token_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as grammar-compressed token ids, read them back and report checksums."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output = output or new_checkpoint_path(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"), output, tokenizer_file, END_ID
    )
    stored_tokens = read_tokens(spark, output)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with 13-word benchmark windows, and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on an 80% split."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.lexicon.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarize the result."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled per document, with source weights cycling 1, 2, 3."""
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", size
    )
    mixed = mix_sources(doc_sizes, weights_in_turn).documents
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components at 85% similarity of 5-word shingles."""
    grouped = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shard_documents(docs, NUM_SHARDS).select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate documents with length and diversity heuristics and a classifier fit to the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(docs, fit_log_ratios_to_labels(docs, labels)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of line runs that have three words or appear in five documents."""
    return delete_repeated_runs(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", _array_size("removed").alias("n_runs"), "text"
    )


def weights_in_turn(sources: Sequence[str | None]) -> list[int]:
    """Assign the weights 1, 2 and 3 to ``sources`` in round-robin order."""
    return [1 + index % 3 for index in range(len(sources))]


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")
