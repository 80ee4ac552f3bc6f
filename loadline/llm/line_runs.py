"""Deduplicate runs of consecutive lines by winnowing over line hashes.

A window's fingerprint is its minimum line hash, so two copies of a run always share a fingerprint.
Fingerprints that occur only once are discarded. The rest are extended with the hashes of preceding
and following lines, and each resulting run is joined only to its first occurrence, so even a line
that appears in a third of all documents needs no pairwise comparisons. Only Spark SQL functions
are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.llm.documents import (
    join_results,
    select_key_and_text,
    text_or_empty,
    with_struct_fields,
    materialize_and_clean_shuffles,
)
from loadline.llm.words import bind, sequence_from_one, span, word_count
from loadline.operators.joins import lookup


@dataclass(frozen=True)
class RunThresholds:
    """Thresholds for deleting a repeated run: a minimum number of either ``lines`` or ``words``.

    If ``documents`` is set, a run of any length found in at least that many also qualifies.
    """

    lines: int = 3
    words: int = 3
    documents: int | None = None

    def reached_by(self, run: Column) -> Column:
        n_words = F.aggregate(
            run["words"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return (F.size(run) >= self.lines) | (n_words >= self.words)

    def is_common(self, n_docs: Column) -> Column:
        return F.lit(False) if self.documents is None else n_docs >= self.documents


# One or two words can repeat in a few documents by chance; in more, they are boilerplate.
DEFAULT_RUN_THRESHOLDS = RunThresholds(documents=5)


def delete_repeated_runs(
    docs: DataFrame, thresholds: RunThresholds = DEFAULT_RUN_THRESHOLDS
) -> DataFrame:
    """Deduplicate long or common runs of lines in ``text``, keeping the first occurrence.

    Occurrences are ordered by ``doc_id`` and line number, so duplicates within a document are also
    removed. Lines are split on ``\\n`` and compared by 64-bit hash. Lines with no words neither
    count towards a run nor break it, and are removed only if they fall inside one. Adds ``n_lines``
    (the original line count), ``n_removed`` and ``removed``, the deleted ranges as zero-based
    ``(start, stop)`` line numbers.

    A null text stays null and, like an empty text, has no lines. Null IDs sort last. Texts with
    the same ID are ordered by hash. Rows with the same ID and text count as one document and all
    get the same result. Output columns overwrite input columns of the same name.
    """
    fingerprints = materialize_and_clean_shuffles(
        _fingerprint_lines(select_key_and_text(docs), thresholds)
    )
    duplicate_fingerprints = (
        fingerprints.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    candidates = lookup(
        fingerprints, duplicate_fingerprints, ["fingerprint"], "left_semi"
    )
    runs = materialize_and_clean_shuffles(_extend_fingerprints(candidates, thresholds))
    short_run_doc_key = F.when(~F.col("is_long"), F.col("place")["key"])
    first_occurrences = (
        runs.groupBy("run", "is_long")
        .agg(
            F.min("place").alias("earliest"),
            F.count_distinct(short_run_doc_key).alias("documents"),
        )
        .filter(F.col("is_long") | thresholds.is_common(F.col("documents")))
        .select("run", "earliest")
    )
    removed_spans = (
        lookup(runs, first_occurrences, ["run"], "inner")
        .filter(F.col("place") > F.col("earliest"))
        .groupBy(F.col("place")["key"].alias("key"))
        .agg(F.collect_set(span(F.col("place")["line"], F.col("stop"))).alias("runs"))
        .select("key", _merge_spans(F.col("runs")).alias("removed"))
    )
    return with_struct_fields(
        join_results(docs, materialize_and_clean_shuffles(removed_spans)),
        bind(_split_lines(), _drop_removed_lines),
    )


def _split_lines() -> Column:
    return F.when(text_or_empty() == "", F.array()).otherwise(F.split("text", "\n"))


def _fingerprint_lines(texts: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return a row per line with words, with its ``context`` and 1-based position ``at`` in it.

    Every such line is a fingerprint: it can form a one-line run, whose minimum hash is its own.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        line_hash = F.xxhash64(line).alias("hash")
        return F.struct(
            line_hash, line_number.alias("line"), word_count(line).alias("words")
        )

    def build_fingerprints(lines: Column) -> Column:
        def attach_context(position: Column) -> Column:
            start = F.greatest(position - (thresholds.lines - 1), F.lit(1))
            return F.struct(
                F.element_at(lines, position)["hash"].alias("fingerprint"),
                F.slice(lines, start, position + thresholds.lines - start).alias(
                    "context"
                ),
                (position - start + 1).alias("at"),
            )

        return F.transform(sequence_from_one(F.size(lines)), attach_context)

    lines_with_words = F.filter(
        F.transform(_split_lines(), build_line_struct), lambda line: line["words"] > 0
    )
    return texts.select("key", F.inline(bind(lines_with_words, build_fingerprints)))


def _min_hash_offset(window: Column) -> Column:
    """Return the zero-based offset of the first line with the window's minimum hash."""
    return (F.array_position(window["hash"], F.array_min(window["hash"])) - 1).cast(
        "int"
    )


def _extend_fingerprints(
    fingerprints: DataFrame, thresholds: RunThresholds
) -> DataFrame:
    """Extend each line ``up`` and ``down`` into every window that has it as its fingerprint."""
    extents = [
        F.struct(F.lit(up).alias("up"), F.lit(down).alias("down"))
        for up in range(thresholds.lines)
        for down in range(thresholds.lines - up)
    ]
    position, up, down, window = (
        F.col(name) for name in ("at", "up", "down", "window")
    )

    def is_in_bounds(extent: Column) -> Column:
        return (position > extent["up"]) & (
            position + extent["down"] <= F.size("context")
        )

    location = F.struct(
        F.col("key")["doc_id"].isNull().alias("is_last"),
        "key",
        F.array_min(window["line"]).alias("line"),
    )
    return (
        fingerprints.select(
            "key", "context", "at", F.inline(F.filter(F.array(*extents), is_in_bounds))
        )
        .withColumn("window", F.slice("context", position - up, up + 1 + down))
        .filter(_min_hash_offset(window) == up)
        .select(
            window["hash"].alias("run"),
            thresholds.reached_by(window).alias("is_long"),
            location.alias("place"),
            (F.array_max(window["line"]) + 1).alias("stop"),
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into contiguous line ranges."""

    def build_ranges(lines: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                lines, lambda line, i: ~F.get(lines, i + step).eqNullSafe(line + step)
            )

        first_lines = find_boundaries(-1)
        last_lines = find_boundaries(1)
        return F.zip_with(
            first_lines, last_lines, lambda first, last: span(first, last + 1)
        )

    lines = F.flatten(
        F.transform(spans, lambda s: F.sequence(s["start"], s["stop"] - 1))
    )
    return bind(F.sort_array(F.array_distinct(lines)), build_ranges)


def _drop_removed_lines(lines: Column) -> Column:
    removed_spans = F.coalesce("removed", F.array())
    starts = F.concat(F.array(F.lit(0)), removed_spans["stop"])
    stops = F.concat(removed_spans["start"], F.array(F.size(lines)))
    retained_slices = F.zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return bind(
        F.flatten(retained_slices),
        lambda retained_lines: F.struct(
            F.when(F.col("text").isNotNull(), F.concat_ws("\n", retained_lines)).alias(
                "text"
            ),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(retained_lines)).cast("long").alias("n_removed"),
            removed_spans.alias("removed"),
        ),
    )
