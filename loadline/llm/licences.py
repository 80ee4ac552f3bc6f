"""Detect licence text in documents with a word-level suffix automaton.

Each text is streamed through a single automaton built from all templates, which finds the longest
template substring ending at each word. Long matches that appear in the same order in the text and
in a template are chained into a span, so a notice is still detected when a name is filled in or a
clause is reworded. The cost per word does not grow with the number of templates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loadline.llm.arrays import (
    ship_package_to_workers,
    split_words,
    iter_text_slices,
    find_true_runs,
)
from loadline.llm.documents import text_or_empty, with_struct_fields
from loadline.llm.licence_templates import TEMPLATES
from loadline.llm.suffix_automaton import Match, SuffixAutomaton
from loadline.llm.words import BARE_WORD


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining matches and reporting chains. Lengths are in words.

    A full template match is always reported. A partial match must meet both ``min_coverage`` and
    ``min_covered``, because short templates for different licences can differ by a single word.
    """

    min_match: int = 3
    max_gap: int = 8
    min_coverage: float = 0.7
    min_covered: int = 12


class Span(NamedTuple):
    """A word range ``[start, stop)`` that matches the fraction ``coverage`` of a template."""

    start: int
    stop: int
    template: int
    label: str
    coverage: float
    verbatim: bool


_SPAN_FIELDS = [
    pa.int64(),
    pa.int64(),
    pa.int32(),
    pa.string(),
    pa.float64(),
    pa.bool_(),
]
_SPANS_TYPE = pa.list_(pa.struct(zip(Span._fields, _SPAN_FIELDS)))
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "spans": _SPANS_TYPE})


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    config: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Add columns describing the licences in each text, in a single scan with no shuffle.

    ``templates`` are ``(label, text)`` pairs. Case and ASCII punctuation are ignored.

    * ``n_words``: the number of words in the text;
    * ``spans``: each :class:`Span` in order, with zero-based word positions and ``template`` as an
      index into ``templates``. All verbatim matches are included, even if they overlap. An inexact
      span is dropped if one with higher coverage spans the same words; on a tie, both are kept;
    * ``labels``: the sorted, distinct span labels;
    * ``score``: the highest span coverage, or 0 if there are no spans.

    A null or empty text has no words and no spans. Rows are scanned independently, so IDs and
    duplicate rows have no effect. Output columns overwrite input columns of the same name.
    """
    ship_package_to_workers(docs.sparkSession)
    scanner = _Scanner(templates, config)

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        chunks = [scanner.scan(texts[rows]) for rows in iter_text_slices(texts)]
        return pa.chunked_array(chunks, _SCAN_RESULT_TYPE).combine_chunks()

    spans = F.col("spans")
    return with_struct_fields(docs, scan(text_or_empty())).withColumns(
        {
            "labels": F.sort_array(F.array_distinct(spans["label"])),
            "score": F.coalesce(F.array_max(spans["coverage"]), F.lit(0.0)),
        }
    )


class _Chain(NamedTuple):
    covered: int
    first: Match
    last: Match


class _Scanner:
    def __init__(
        self, templates: Sequence[tuple[str, str]], config: ChainingConfig
    ) -> None:
        template_texts = pa.array([text for _, text in templates], pa.string())
        words, offsets = split_words(template_texts, BARE_WORD)
        encoded = pc.dictionary_encode(words)
        self.labels = [label for label, _ in templates]
        self.lengths = np.diff(offsets).tolist()
        if not 1 <= config.min_match <= min(self.lengths, default=0):
            raise ValueError(
                f"templates of at least {config.min_match} words are needed"
            )
        self.chaining = config
        self.alphabet = encoded.dictionary
        sequences = np.split(encoded.indices.to_numpy(), offsets[1:-1])
        self.automaton = SuffixAutomaton([symbols.tolist() for symbols in sequences])

    def scan(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts, BARE_WORD)
        symbols = pc.index_in(words, self.alphabet).fill_null(-1).to_numpy()
        # Out-of-vocabulary words and text boundaries both reset the automaton to its root.
        symbols = np.insert(symbols, offsets[1:], -1)
        text_starts = offsets + np.arange(len(offsets))
        starts, stops = find_true_runs(symbols >= 0)
        is_long = stops - starts >= self.chaining.min_match
        starts, stops = starts[is_long], stops[is_long]
        rows = np.searchsorted(text_starts, starts, "right") - 1

        matches = defaultdict(list)
        for row, start, stop, run_offset in np.c_[
            rows, starts, stops, starts - text_starts[rows]
        ].tolist():
            run = symbols[start:stop].tolist()
            matches[row] += self.automaton.long_matches(
                run, self.chaining.min_match, run_offset
            )
        spans = [
            _suppress_overlapping_spans(sorted(self._spans(matches[row])))
            for row in range(len(texts))
        ]
        columns = [pa.array(np.diff(offsets)), pa.array(spans, _SPANS_TYPE)]
        return pa.StructArray.from_arrays(columns, type=_SCAN_RESULT_TYPE)

    def _spans(self, matches: list[Match]) -> Iterator[Span]:
        for template, template_matches in groupby(
            sorted(matches), lambda match: match.sequence
        ):
            length = self.lengths[template]
            threshold = max(
                self.chaining.min_covered, self.chaining.min_coverage * length
            )
            for covered, first, last in _chain_matches(
                template_matches, self.chaining.max_gap
            ):
                if (verbatim := first.length == length) or covered >= threshold:
                    bounds = first.start, last.start + last.length
                    yield Span(
                        *bounds,
                        template,
                        self.labels[template],
                        covered / length,
                        verbatim,
                    )


def _chain_matches(matches: Iterator[Match], max_gap: int) -> list[_Chain]:
    """Chain colinear matches, given in text order, and return the best chain per starting match."""
    best_chains: dict[Match, _Chain] = {}
    active_chains: list[_Chain] = []
    for match in matches:
        active_chains = [
            c
            for c in active_chains
            if match.start - (c.last.start + c.last.length) <= max_gap
        ]
        chain = _Chain(match.length, match, match)
        for covered, first, last in active_chains:
            text_delta = match.start - last.start
            template_delta = match.offset - last.offset
            gain = match.length - max(0, last.length - min(text_delta, template_delta))
            can_extend = (
                text_delta > 0
                and 0 < template_delta <= last.length + max_gap
                and gain > 0
            )
            if can_extend and covered + gain > chain.covered:
                chain = _Chain(covered + gain, first, match)
        active_chains.append(chain)
        best_chains[chain.first] = max(chain, best_chains.get(chain.first, chain))
    return list(best_chains.values())


def _suppress_overlapping_spans(spans: list[Span]) -> list[Span]:
    """Drop inexact spans mostly overlapped by one with higher coverage. Input must be sorted."""
    suppressed, active_spans = set(), []
    for span in spans:
        active_spans = [other for other in active_spans if other.stop > span.start]
        for other in active_spans:
            worse, better = sorted([span, other], key=lambda s: s.coverage)
            mostly_overlaps = (
                2 * (min(span.stop, other.stop) - span.start) > worse.stop - worse.start
            )
            if mostly_overlaps and worse.coverage < better.coverage:
                suppressed.add(worse)
        active_spans.append(span)
    return [span for span in spans if span not in suppressed]
