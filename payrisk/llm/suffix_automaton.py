"""Suffix automata and greedy cross-parsing of a batch of texts against a reference text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from payrisk.llm.arrays import expand_ranges

SEGMENT_BYTES = 256

_WARMUP_BYTES = 64


@dataclass(frozen=True, eq=False)
class SuffixAutomaton:
    """Edge list of the minimal automaton in which every substring of a reference text is a path from state 0."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    text_length: int

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton in linear time, one byte at a time (Blumer et al., 1985)."""
        edges: list[dict[int, int]] = [{}]
        suffix_links, max_lengths, last = [-1], [0], 0
        for symbol in text:
            state, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = edges[state][symbol]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(edges)
                edges.append(edges[target].copy())
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and edges[state][symbol] == target:
                    edges[state][symbol] = clone
                    state = suffix_links[state]
        edge_list = [
            (state, *edge)
            for state, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ]
        return cls(*np.array(edge_list, np.int32).reshape(-1, 3).T, len(text))

    def phrases(self, segments: TextSegments) -> np.ndarray:
        """Count the phrases in each text's greedy longest-match parse against the reference text.

        A byte that is absent from the reference text counts as its own phrase.

        Greedy parses that start at different offsets quickly converge, so the last bytes of a segment almost
        always predict the next segment's entry state and all segments can be parsed speculatively in parallel.
        Mispredicted segments are reparsed sequentially, which gives an exact count in linear time.
        """
        parser = _Parser(self)
        is_continuation = segments.continues
        initial_states = np.full(len(is_continuation), parser.stuck, np.int32)
        predicted_states, _ = parser.side_by_side(
            segments, initial_states, SEGMENT_BYTES - _WARMUP_BYTES
        )
        entry_states = np.where(
            is_continuation, np.roll(predicted_states, 1), initial_states
        )
        exit_states, counts = parser.side_by_side(segments, entry_states)
        for i in np.flatnonzero(
            is_continuation & (entry_states != np.roll(exit_states, 1))
        ).tolist():
            while (
                i < len(is_continuation)
                and is_continuation[i]
                and entry_states[i] != exit_states[i - 1]
            ):
                entry_states[i] = exit_states[i - 1]
                exit_states[i], counts[i] = parser.alone(
                    segments.symbols_of(i), int(entry_states[i])
                )
                i += 1
        return np.bincount(segments.rows, counts, segments.n_texts)


class TextSegments:
    """Texts split into segments of at most ``SEGMENT_BYTES`` for vectorised parsing.

    ``rows`` holds each segment's text index, and ``continues`` flags segments that are not first in their text.
    ``steps[i]`` holds byte ``i`` of every segment that is long enough, ordered by ``longest_first``.
    """

    def __init__(self, data: bytes, bounds: np.ndarray) -> None:
        self.n_texts = len(bounds) - 1
        segment_counts = -(-np.diff(bounds) // SEGMENT_BYTES)
        self.rows = np.repeat(np.arange(self.n_texts), segment_counts)
        self._symbols = np.frombuffer(data, np.uint8)
        self._starts = bounds[self.rows] + SEGMENT_BYTES * expand_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        self._lengths = np.minimum(bounds[self.rows + 1] - self._starts, SEGMENT_BYTES)
        self.continues = self._starts > bounds[self.rows]

        self.longest_first = np.argsort(-self._lengths, kind="stable")
        starts = self._starts[self.longest_first]
        active_counts = np.searchsorted(
            -self._lengths[self.longest_first], -np.arange(self._lengths.max(initial=0))
        )
        self.steps = [
            self._symbols.take(starts[:count] + step)
            for step, count in enumerate(active_counts)
        ]

    def symbols_of(self, segment_index: int) -> np.ndarray:
        """Return the bytes of one segment."""
        return self._symbols[self._starts[segment_index] :][
            : self._lengths[segment_index]
        ]


class _Parser:
    """An automaton stored as a flat transition table, with a row per state and a column per byte in its alphabet.

    A transition is encoded as twice the offset of the next state's row, plus 1 if the byte starts a new phrase.
    The ``stuck`` transition leads to a state with no outgoing edges, which is the initial state for every text.
    """

    def __init__(self, automaton: SuffixAutomaton) -> None:
        alphabet = np.flatnonzero(np.bincount(automaton.symbols))
        width = len(alphabet) + 1
        self._column = np.zeros(256, np.int32)
        self._column[alphabet] = np.arange(1, width)
        n_states = automaton.targets.max(initial=0) + 1
        self.stuck = 2 * width * n_states

        columns = self._column[automaton.symbols]
        targets = 2 * width * automaton.targets
        restart_row = np.full(width, self.stuck, np.int32)
        is_root_edge = automaton.sources == 0
        restart_row[columns[is_root_edge]] = targets[is_root_edge]
        self._moves = np.tile(restart_row + 1, n_states + 1)
        self._moves[automaton.sources * width + columns] = targets

    def side_by_side(
        self, segments: TextSegments, entry_states: np.ndarray, offset: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's last transition and new phrase count, starting in ``entry_states`` at byte ``offset``."""
        transitions = entry_states[segments.longest_first]
        counts = np.zeros_like(transitions)
        for symbols in segments.steps[offset:]:
            active = slice(len(symbols))
            transitions[active] = self._moves.take(
                (transitions[active] >> 1) + self._column.take(symbols)
            )
            counts[active] += transitions[active] & 1
        original_order = np.argsort(segments.longest_first)
        return transitions[original_order], counts[original_order]

    def alone(self, symbols: np.ndarray, transition: int) -> tuple[int, int]:
        """Parse a single segment and return its last transition and new phrase count."""
        table, count = memoryview(self._moves), 0
        for column in self._column.take(symbols).tolist():
            transition = table[(transition >> 1) + column]
            count += transition & 1
        return transition, count
