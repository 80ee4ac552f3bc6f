from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadline.llm.licence_templates import NOTICES
from loadline.llm.licences import scan_licences
from loadline.llm.suffix_automaton import SuffixAutomaton
from tests.llm import plainly
from tests.llm.corpus import documents, generate_text

SYMBOL_LISTS = st.lists(st.integers(0, 3), max_size=14)
NOTICES_BY_LABEL = dict(NOTICES)


@settings(deadline=None, database=None)
@given(st.lists(SYMBOL_LISTS, max_size=4), SYMBOL_LISTS)
def test_matching_statistics_report_longest_matching_substrings(sequences, symbols):
    substrings = {
        w
        for seq in sequences
        for n in range(15)
        for w in plainly.sliding_windows(seq, n)
    } | {()}
    expected = [
        max(
            stop - start
            for start in range(stop + 1)
            if tuple(symbols[start:stop]) in substrings
        )
        for stop in range(1, len(symbols) + 1)
    ]
    automaton = SuffixAutomaton(sequences)
    assert [length for _, length in automaton.matching_statistics(symbols)] == expected
    assert len(automaton.moves) <= 2 * sum(map(len, sequences)) + 1

    matches = automaton.long_matches(symbols, 2)
    for seq_index, start, offset, length in matches:
        assert (
            symbols[start : start + length]
            == sequences[seq_index][offset : offset + length]
        )
    full_matches = {
        (m.sequence, m.start) for m in matches if m.length == len(sequences[m.sequence])
    }
    assert full_matches == {
        (seq_index, start)
        for seq_index, seq in enumerate(sequences)
        for start, window in enumerate(plainly.sliding_windows(symbols, len(seq)))
        if len(seq) >= 2 and window == tuple(seq)
    }


def run_licence_scan(spark, texts, **options):
    result = scan_licences(documents(spark, enumerate(texts)).coalesce(1), **options)
    return result.orderBy("doc_id").collect()


def test_edited_notice_matches_as_single_span(spark):
    notice = (
        NOTICES_BY_LABEL["mit"]
        .replace("any person", "Acme and its friends")
        .replace("merge,", "")
    )
    (row,) = run_licence_scan(
        spark, [f"{generate_text(1, 20)} {notice} {generate_text(2, 20)}"]
    )
    (span,) = row.spans
    length = len(plainly.words(NOTICES_BY_LABEL["mit"], plainly.BARE))
    assert (span.start, span.stop, span.verbatim) == (20, row.n_words - 20, False)
    assert row.labels == ["mit"] and row.score == (length - 3) / length


def test_reports_only_best_match_among_similar_notices(spark):
    texts = [
        NOTICES_BY_LABEL["gpl-3"],
        NOTICES_BY_LABEL["gpl-2"].replace("program", "Widget"),
    ]
    assert [row.labels for row in run_licence_scan(spark, texts)] == [
        ["gpl-3"],
        ["gpl-2"],
    ]


def test_ignores_fragments_and_near_misses(spark):
    words = NOTICES_BY_LABEL["mit"].split()
    texts = [
        "Apache License, Version 1.1",
        "released under the",
        "MIT license, in the next document",
        " ".join(words[:20]),
        " ".join(words[25:] + words[:25]),
        " ".join([*words[:25], generate_text(1, 30), *words[25:]]),
    ]
    assert [(row.labels, row.score) for row in run_licence_scan(spark, texts)] == [
        ([], 0.0)
    ] * len(texts)


def test_finds_all_overlapping_verbatim_matches(spark):
    (row,) = run_licence_scan(
        spark, ["la la la la la"], templates=[("a", "la la la"), ("b", "la la la la")]
    )
    matches = sorted((span.label, span.start) for span in row.spans)
    assert matches == [("a", 0), ("a", 1), ("a", 2), ("b", 0), ("b", 1)]


def test_rejects_template_too_short_to_match(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        run_licence_scan(spark, ["text"], templates=[("short", "MIT License")])
