"""Exact edit distance matching that avoids comparing all pairs of texts.

An edit inserts, deletes or replaces one code point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize_all, materialize_with_metrics
from loadline.functions.text import fingerprint
from loadline.operators.graphs import build_star_edges
from loadline.operators.joins import count_rows_by_key, lookup, union_all

WINDOW = 128
MAX_BLOCK_SIZE = 50


def text_id(*parts: Column) -> Column:
    """Return a 128-bit fingerprint, used to avoid shuffling long texts once per code point."""
    high, low = fingerprint(*parts)
    return F.struct(high.alias("high"), low.alias("low"))


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` between :func:`text_id` values that connect all texts one edit apart.

    ``texts`` must be unique on ``text``. Each single code point deletion is matched against the
    full texts to find insertions and deletions, and against other deletions at the same position
    to find substitutions. Substitution groups are connected as a star graph. Long texts are
    processed in windows to avoid copying the full text for every deletion.

    The joins must not be broadcast. There is one deletion per code point, but Spark estimates the
    deletions to be no larger than the texts and would collect them all in a single process.
    """
    window = F.col("window")
    context_id = F.col("outside")
    position = F.col("place")
    deletion_variant = F.concat(
        F.left(window, position - 1), F.substr(window, position + 1)
    )
    deletions = (
        _split_into_windows(texts, WINDOW + 1)
        .filter(window != "")
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length(window))))
        .select("id", "place", text_id(context_id, deletion_variant).alias("remainder"))
        .hint("merge")
    )
    originals = _split_into_windows(texts, WINDOW).select(
        text_id(context_id, window).alias("remainder"), F.col("id").alias("b")
    )
    deletion_edges = lookup(deletions, originals, ["remainder"], "inner").select(
        F.col("id").alias("a"), "b"
    )
    return union_all(
        [deletion_edges, build_star_edges(deletions, ["place", "remainder"], "id")]
    )


def _split_into_windows(texts: DataFrame, width: int) -> DataFrame:
    """Emit a ``window`` every ``WINDOW`` code points, with its context hashed as ``outside``."""
    text, start = F.col("text"), F.col("start")
    starts = F.explode(F.sequence(F.lit(0), F.length(text), F.lit(WINDOW)))
    return texts.withColumn("start", starts).select(
        text_id(text).alias("id"),
        F.substr(text, start + 1, F.lit(width)).alias("window"),
        text_id(F.left(text, start), F.substr(text, start + width + 1)).alias(
            "outside"
        ),
    )


def fuzzy_join(
    queries: DataFrame,
    references: DataFrame,
    keys: Sequence[str],
    max_distance: int,
    max_block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Join on ``keys`` where ``text`` is within ``max_distance`` edits of ``known_text``.

    The result includes the edit ``distance`` and may contain duplicate pairs.

    Each reference text is split into ``max_distance + 1`` segments. Any match must leave at least
    one segment intact, with a bounded shift (Pass-Join; Li, Deng, Wang and Feng, 2011). Each query
    probes for the few segments it could contain, and only those candidate pairs are verified.

    Common segments, as in "Layout for ...", cause skew. When more than ``max_block_size`` texts on
    each side share a segment, it is removed and the remainders are split again. This is safe
    because the remainders have the same edit distance.
    """
    block_keys = [*keys, "_size", "_segments"]
    probes = queries.select(
        "*", F.col("text").alias("_rest"), F.lit(0).alias("_segments")
    )
    index = references.select(
        "*", F.col("known_text").alias("_rest"), F.lit(0).alias("_segments")
    )
    # Splitting a remainder no longer than max_distance cannot prune any more candidates.
    is_skewed = (F.least("lefts", "rights") > max_block_size) & (
        F.col("_size") > max_distance
    )
    pairs = []
    while True:
        probes, index = _build_probe_keys(probes, max_distance), _build_index_keys(
            index, max_distance
        )
        skewed_blocks, metrics = materialize_with_metrics(
            count_rows_by_key(probes, index, block_keys).filter(is_skewed),
            blocks=F.count("*"),
        )
        unskewed_probes = lookup(probes, skewed_blocks, block_keys, "left_anti")
        pairs.append(
            lookup(
                unskewed_probes.drop("_rest"), index.drop("_rest"), block_keys, "inner"
            )
        )
        if not metrics["blocks"]:
            break
        probes, index = materialize_all(
            *(
                lookup(df, skewed_blocks, block_keys, "left_semi").distinct()
                for df in (probes, index)
            )
        )
    return (
        union_all(pairs)
        .drop("_size", "_segments")
        .withColumn(
            "distance", F.levenshtein("text", "known_text", threshold=max_distance)
        )
        .filter(F.col("distance") >= 0)
    )


def _build_index_keys(references: DataFrame, max_distance: int) -> DataFrame:
    segment_specs = [(0, part, 0) for part in range(max_distance + 1)]
    return _extract_segments(references, segment_specs, max_distance + 1)


def _build_probe_keys(queries: DataFrame, max_distance: int) -> DataFrame:
    # For at least one intact segment, the edits on each side do not outnumber the segments there.
    segment_specs = [
        (length_diff, part, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for part in range(max_distance + 1)
        for shift in range(-part, part + 1)
        if abs(length_diff - shift) <= max_distance - part
    ]
    return _extract_segments(queries, segment_specs, max_distance + 1)


def _extract_segments(
    rows: DataFrame, segment_specs: Sequence[tuple[int, int, int]], num_segments: int
) -> DataFrame:
    """Emit one row per spec, removing its segment from ``_rest`` and hashing it into ``_segments``.

    Each spec is ``(length_diff, part, shift)``: the length of ``_rest`` minus that of the reference
    remainder, the index of the reference segment, and the shift in that segment's position.
    """
    specs_sql = ", ".join(
        f"struct({n} AS _longer, {p} AS _part, {s} AS _shift)"
        for n, p, s in segment_specs
    )
    size = F.col("_size")
    part = F.col("_part")
    shift = F.col("_shift")
    start, end = (
        F.floor(n * size / num_segments).cast("int") + shift for n in (part, part + 1)
    )
    segment = F.substr("_rest", start + 1, end - start)
    return (
        rows.selectExpr("*", f"inline(array({specs_sql}))")
        .withColumn("_size", F.length("_rest") - F.col("_longer"))
        .filter((size >= 0) & (start >= 0) & (end <= F.length("_rest")))
        .withColumn("_segments", F.xxhash64("_segments", size, part, segment))
        .withColumn(
            "_rest", F.concat(F.left("_rest", start), F.substr("_rest", end + 1))
        )
        .drop("_longer", "_part", "_shift")
    )
