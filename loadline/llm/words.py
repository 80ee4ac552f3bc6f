"""Column expressions for tokenizing and hashing text. All run in time linear in the text length."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches tokens delimited by ASCII whitespace.
SPACED_WORD = r"\S+"
# Matches runs of digits, lowercase ASCII letters and non-ASCII characters in case-folded text.
BARE_WORD = "[a-z0-9\u0080-\U0010ffff]+"


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column, pattern: str = SPACED_WORD) -> Column:
    """Tokenize ``text`` into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column, pattern: str = SPACED_WORD) -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def sequence_from_one(last: Column) -> Column:
    """Return the integers from 1 to ``last`` inclusive, or an empty array if ``last`` < 1."""
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(
        F.array().cast("array<int>")
    )


def map_sliding_windows(
    items: Column, width: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(window, start)`` to each window of ``width`` items. ``start`` is 1-based."""
    return bind(
        items,
        lambda bound_items: F.transform(
            sequence_from_one(F.size(bound_items) - (width - 1)),
            lambda start: func(F.slice(bound_items, start, width), start),
        ),
    )


def reduce_sliding_windows(
    items: Column, width: int, merge: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` items to one value, in ``log2(width)`` passes.

    ``merge`` combines the results for a window's two halves, which may overlap.
    """
    if width == 1:
        return items
    step = width // 2

    def merge_halves(halves: Column) -> Column:
        num_windows = F.greatest(F.size(halves) - step, F.lit(0))
        left = F.slice(halves, 1, num_windows)
        right = F.slice(halves, 1 + step, num_windows)
        return F.zip_with(left, right, lambda first, second: merge(first, second))

    return bind(reduce_sliding_windows(items, width - step, merge), merge_halves)


def word_hashes(words: Column) -> Column:
    """Hash each word with CRC-32, which is by far Spark's cheapest hash inside a lambda."""
    return F.transform(words, lambda word: F.crc32(word))


def pair_hash(first: Column, second: Column) -> Column:
    """Combine two hashes into one that is ten bits wider than the wider input."""
    return first * 1021 + second


def gram_hashes(words: Column, width: int) -> Column:
    """Hash each n-gram of ``width`` words. Hashes can collide; use them only to find candidates."""

    def truncated_pair_hash(first: Column, second: Column) -> Column:
        return pair_hash(first % 2**52, second % 2**52)

    return reduce_sliding_windows(
        word_hashes(words), width, pair_hash if width <= 8 else truncated_pair_hash
    )


def covered(spans: Column) -> Column:
    """Count the positions covered by at least one ``(start, stop)`` span. Starts must be >= 0."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc["reach"], span["stop"])
        newly_covered = max_stop - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["total"] + newly_covered).alias("total"), max_stop.alias("reach")
        )

    zero = F.lit(0).cast("long")
    initial_state = F.struct(zero.alias("total"), zero.alias("reach"))
    return F.aggregate(F.sort_array(spans), initial_state, merge_span)["total"]


def span(start: Column, stop: Column) -> Column:
    """Build a struct for the half-open interval ``[start, stop)``."""
    return F.struct(start.alias("start"), stop.alias("stop"))
