"""A generalised suffix automaton for matching against all substrings of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

ROOT = 0


class Match(NamedTuple):
    """A match of ``length`` symbols at ``start`` in the input and ``offset`` in a sequence."""

    sequence: int
    start: int
    offset: int
    length: int


class SuffixAutomaton:
    """Suffix automaton built online (Blumer et al., 1985), with at most two states per symbol."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for symbols in sequences:
            state = ROOT
            for symbol in symbols:
                state = self._append(state, symbol)

        # End positions (endpos sets) of each state's substrings, keyed by sequence index.
        self.ends: list[dict[int, list[int]]] = [{} for _ in self.moves]
        for sequence_index, symbols in enumerate(sequences):
            prefix_state = ROOT
            for end, symbol in enumerate(symbols, 1):
                prefix_state = state = self.moves[prefix_state][symbol]
                while state != ROOT:
                    self.ends[state].setdefault(sequence_index, []).append(end)
                    state = self.link[state]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each symbol."""
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if symbol in self.moves[state]:
                state = self.moves[state][symbol]
                length = length + 1
            yield state, length

    def long_matches(
        self, symbols: Iterable[int], min_length: int, start_offset: int = 0
    ) -> list[Match]:
        """Return each sequence's longest matches of at least ``min_length`` symbols.

        Input positions are numbered from ``start_offset``.
        """
        lengths = {}
        for stop, (state, length) in enumerate(
            self.matching_statistics(symbols), start_offset + 1
        ):
            longer_match_ends: dict[int, list[int]] = {}
            while length >= min_length:
                for sequence_index in (
                    self.ends[state].keys() - longer_match_ends.keys()
                ):
                    for end in self.ends[state][sequence_index]:
                        lengths[sequence_index, stop - length, end - length] = length
                longer_match_ends = self.ends[state]
                state = self.link[state]
                length = self.longest[state]
        return [Match(*location, length) for location, length in lengths.items()]

    def _append(self, last_state: int, symbol: int) -> int:
        if symbol in self.moves[last_state]:
            return self._exact_successor(last_state, symbol)
        new_state = self._add_state({}, ROOT, self.longest[last_state] + 1)
        state = last_state
        while state >= ROOT and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Find or clone the state whose longest string is that of ``state`` plus ``symbol``."""
        target = self.moves[state][symbol]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.link[target], length)
        self.link[target] = clone
        while state >= ROOT and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
