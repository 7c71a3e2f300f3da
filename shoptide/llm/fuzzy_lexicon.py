"""Fuzzy-match words against a lexicon by intersecting Levenshtein automata with the lexicon's trie.

Each state is the set of trie nodes reachable from the input so far, along with their minimum edit distances.
States are built lazily and cached in a transition table, so a single array lookup advances a whole batch of words
by one character.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa

from shoptide.llm.texts import TextBatch, code_points

_DEAD, _START, _UNEXPLORED = 0, 1, -1
_MAX_TABLE_CELLS = 1 << 21


@dataclass(frozen=True)
class Term:
    """A whole word, or a prefix if ``is_stem`` is set, matched within an edit distance of ``max_edits``."""

    text: str
    is_stem: bool = False
    max_edits: int = 0


@dataclass(eq=False)
class _Node:
    """A trie node. ``slack`` is the largest ``max_edits`` in its subtree; ``tail`` matches any suffix after a stem."""

    slack: int = 0
    is_tail: bool = False
    tail: "_Node | None" = None
    children: "dict[str, _Node]" = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)


class FuzzyLexicon:
    def __init__(self, terms: Sequence[Term]) -> None:
        self._terms = terms
        self._alphabet = sorted({char for term in terms for char in term.text})
        self._root = _Node()
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._forget_states()

    def matches(self, words: pa.Array) -> dict[int, list[tuple[int, int]]]:
        """Map the index of each matching word to its (term index, Levenshtein distance) pairs."""
        if self._moves.size > _MAX_TABLE_CELLS:
            self._forget_states()
        char_codes = code_points(TextBatch(words).data)
        symbols = (
            pd.Index(
                [ord(char) for char in self._alphabet], dtype=np.int64
            ).get_indexer(char_codes)
            + 1
        )
        ends = np.flatnonzero(char_codes == ord("\n"))
        starts = np.append(0, ends + 1)[:-1]

        states = np.full(len(words), _START)
        active = np.arange(len(words))
        # Past the longest possible match only tail nodes remain, so further characters can't change the state.
        for depth in range(
            max((len(term.text) + term.max_edits for term in self._terms), default=0)
            + 1
        ):
            active = active[
                (states[active] != _DEAD) & (starts[active] + depth < ends[active])
            ]
            states[active] = self._advance(
                states[active], symbols[starts[active] + depth]
            )
        is_accepting = np.array([bool(term_matches) for term_matches in self._accepted])
        return {
            word_idx: self._accepted[states[word_idx]]
            for word_idx in np.flatnonzero(is_accepting[states]).tolist()
        }

    def _insert(self, term_id: int, term: Term) -> None:
        path = [self._root]
        for char in term.text:
            path.append(path[-1].children.setdefault(char, _Node()))
        if term.is_stem:
            path[-1].tail = path[-1].tail or _Node(is_tail=True)
            path.append(path[-1].tail)
        path[-1].terms.append(term_id)
        for node in path:
            node.slack = max(node.slack, term.max_edits)

    def _forget_states(self) -> None:
        """Reset the state cache and transition table. Column 0 is reserved for characters outside the alphabet."""
        self._states: list[dict[_Node, int]] = []
        self._numbers: dict[frozenset, int] = {}
        self._accepted: list[list[tuple[int, int]]] = []
        self._moves = np.full((2, len(self._alphabet) + 1), _UNEXPLORED, np.int32)
        self._state([])
        self._state([(self._root, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        is_unexplored = self._moves[states, symbols] == _UNEXPLORED
        for cell in np.unique(
            states[is_unexplored] * self._moves.shape[1] + symbols[is_unexplored]
        ).tolist():
            state_id, symbol = divmod(cell, self._moves.shape[1])
            next_state_id = self._step(
                self._states[state_id], self._alphabet[symbol - 1] if symbol else None
            )
            self._moves[state_id, symbol] = next_state_id
        return self._moves[states, symbols]

    def _step(self, state: dict[_Node, int], char: str | None) -> int:
        """Return the next state ID for ``char``. An insertion stays at a node; a match or substitution moves to a child."""
        frontier = []
        for node, edits in state.items():
            frontier.append((node, edits + (not node.is_tail)))
            frontier += [
                (child, edits + (label != char))
                for label, child in node.children.items()
            ]
        return self._state(frontier)

    def _state(self, frontier: list[tuple[_Node, int]]) -> int:
        """Get or create the state ID for the epsilon closure of ``frontier``, following deletions and stem tails."""
        state: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < state.get(node, node.slack + 1):
                state[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
                frontier += [(node.tail, edits)] if node.tail else []

        state_id = self._numbers.setdefault(frozenset(state.items()), len(self._states))
        if state_id == len(self._states):
            candidates = [
                (term_id, edits)
                for node, edits in state.items()
                for term_id in node.terms
            ]
            self._states.append(state)
            self._accepted.append(
                sorted(
                    match
                    for match in candidates
                    if match[1] <= self._terms[match[0]].max_edits
                )
            )
        if state_id == len(self._moves):
            self._moves = np.vstack(
                [self._moves, np.full_like(self._moves, _UNEXPLORED)]
            )
        return state_id
