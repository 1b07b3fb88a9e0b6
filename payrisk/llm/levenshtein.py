"""Fuzzy matching of words against a lexicon.

The Levenshtein automata of all terms are combined over the lexicon's trie, so terms with a common prefix
share states. Each combined state is a set of (trie node, edit count) pairs. The DFA is built lazily as words
first reach each state, after which a transition costs one table lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from payrisk.llm.arrays import find_sorted
from payrisk.llm.texts import Texts

NO_TERM = -1

_DEAD, _START, _UNKNOWN = 0, 1, -1


@dataclass(frozen=True)
class Pattern:
    """A word to match within ``max_edits`` edits. If ``stem`` is set, any suffix may follow."""

    text: str
    max_edits: int = 0
    stem: bool = False


@dataclass(eq=False)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    most_edits: int = 0
    terms: list[int] = field(default_factory=list)
    any_ending: _TrieNode | None = None
    absorbs: bool = False


class LexiconAutomaton:
    """Vectorised matcher that finds the closest pattern for each word. Edits are allowed at any position."""

    def __init__(self, patterns: Sequence[Pattern]) -> None:
        self._patterns = patterns
        self._letters = sorted(
            {letter for pattern in patterns for letter in pattern.text}
        )
        self._root = _build_trie(patterns)
        self._states: list[dict[_TrieNode, int]] = []
        self._numbers: dict[frozenset, int] = {}
        self._matches: list[tuple[int, int]] = []
        # Transition table. The last column covers all letters that appear in no pattern.
        self._next = np.full((64, len(self._letters) + 1), _UNKNOWN, np.int32)
        self._number({})
        start_state: dict[_TrieNode, int] = {}
        _add_epsilon_closure(start_state, self._root, 0)
        self._number(start_state)

    def match(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's pattern index (or ``NO_TERM``) and edit distance. Ties go to the first pattern."""
        starts = words.character_bounds[:-1]
        lengths = np.diff(words.character_bounds) - 1

        state_ids = np.full(len(words), _START)
        active, position = np.flatnonzero(lengths), 0
        while active.size:
            state_ids[active] = self._advance(
                state_ids[active], words.code_points[starts[active] + position]
            )
            position += 1
            active = active[(state_ids[active] != _DEAD) & (lengths[active] > position)]
        edits, term_ids = np.array(self._matches)[state_ids].T
        return term_ids, edits

    def _advance(self, state_ids: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        in_alphabet, indices = find_sorted(
            np.array([ord(letter) for letter in self._letters], np.uint32), code_points
        )
        letter_ids = np.full(len(in_alphabet), len(self._letters))
        letter_ids[in_alphabet] = indices
        uncached = self._next[state_ids, letter_ids] == _UNKNOWN
        for state_id, letter_id in set(
            zip(state_ids[uncached].tolist(), letter_ids[uncached].tolist())
        ):
            letter = (
                self._letters[letter_id] if letter_id < len(self._letters) else None
            )
            next_state_id = self._number(self._after(self._states[state_id], letter))
            self._next[state_id, letter_id] = next_state_id
        return self._next[state_ids, letter_ids]

    def _after(
        self, state: dict[_TrieNode, int], letter: str | None
    ) -> dict[_TrieNode, int]:
        next_state: dict[_TrieNode, int] = {}
        for node, edits in state.items():
            if letter in node.children:
                _add_epsilon_closure(next_state, node.children[letter], edits)
            if node.absorbs:
                _add_epsilon_closure(next_state, node, edits)
            elif edits < node.most_edits:
                _add_epsilon_closure(next_state, node, edits + 1)
                for child in node.children.values():
                    _add_epsilon_closure(next_state, child, edits + 1)
        return next_state

    def _number(self, state: dict[_TrieNode, int]) -> int:
        state_id = self._numbers.setdefault(frozenset(state.items()), len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            candidates = (
                (edits, term_id)
                for node, edits in state.items()
                for term_id in node.terms
            )
            accepted = (
                match
                for match in candidates
                if match[0] <= self._patterns[match[1]].max_edits
            )
            self._matches.append(min(accepted, default=(0, NO_TERM)))
            if state_id == len(self._next):
                self._next = np.vstack([self._next, np.full_like(self._next, _UNKNOWN)])
        return state_id


def _add_epsilon_closure(
    state: dict[_TrieNode, int], node: _TrieNode, edits: int
) -> None:
    """Add ``node`` to ``state``, along with every node reachable from it without consuming input."""
    if edits < state.get(node, node.most_edits + 1):
        state[node] = edits
        if node.any_ending:
            _add_epsilon_closure(state, node.any_ending, edits)
        for child in node.children.values():
            _add_epsilon_closure(state, child, edits + 1)


def _build_trie(patterns: Sequence[Pattern]) -> _TrieNode:
    root = _TrieNode()
    for term_id, pattern in enumerate(patterns):
        path = [root]
        for letter in pattern.text:
            path.append(path[-1].children.setdefault(letter, _TrieNode()))
        if pattern.stem:
            path[-1].any_ending = path[-1].any_ending or _TrieNode(absorbs=True)
            path.append(path[-1].any_ending)
        path[-1].terms.append(term_id)
        for node in path:
            node.most_edits = max(node.most_edits, pattern.max_edits)
    return root
