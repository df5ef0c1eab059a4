"""A deterministic finite automaton for fuzzy matching of lexicon terms.

The automaton is the intersection of the lexicon's trie with a Levenshtein automaton: each state is the set of
trie nodes reachable from the input prefix, with their minimum edit distances. It is precomputed as a transition
table and run over all words of a text in one vectorized pass. Most words are rejected after a few letters.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

_BOUNDARY, _OTHER_LETTER = 0, 1
_REJECTED, _START = 0, 1
_UNICODE_PLANE_SIZE = 0x10000
# A match code packs the edit distance into the bits above the term index, so the smallest code is the closest match.
_TERM_BITS = 20


class Term(NamedTuple):
    """A lowercase term, matched as a whole word or, if ``is_stem`` is set, as a word prefix."""

    text: str
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        """The maximum edit distance allowed. Short terms must match exactly to avoid false positives."""
        return 0 if len(self.text) < 5 else 1 if len(self.text) < 9 else 2


@dataclass(eq=False)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    max_edits: int = 0


@dataclass(frozen=True)
class LexiconAutomaton:
    """A table-driven fuzzy matcher for a lexicon.

    ``symbols`` maps code points to columns of the transition table ``moves``. Each table entry is the next
    state or, if negative, the bitwise complement of a match code.
    """

    symbols: np.ndarray
    moves: np.ndarray

    @classmethod
    def build(cls, terms: Sequence[Term]) -> "LexiconAutomaton":
        """Build an automaton that accepts words within ``max_edits`` of a term, allowing edits at any position."""
        root = _build_trie(terms)
        alphabet = sorted({letter for term in terms for letter in term.text})
        symbol_ids = {
            letter: index for index, letter in enumerate(alphabet, _OTHER_LETTER + 1)
        }
        states: list[tuple[dict[_Node, int], int | None]] = [
            ({}, None),
            (_add_deletion_closure({}, [(root, 0)]), None),
        ]
        state_ids = {}

        def find_best_match(
            active: dict[_Node, int], stem_match: int | None, at_word_end: bool
        ) -> int | None:
            match_codes = [
                edits << _TERM_BITS | term_index
                for node, edits in active.items()
                for term_index in node.terms
                if edits <= terms[term_index].max_edits
                and (at_word_end or terms[term_index].is_stem)
            ]
            return min(
                match_codes + ([] if stem_match is None else [stem_match]), default=None
            )

        def resolve_transition(active: dict[_Node, int], stem_match: int | None) -> int:
            stem_match = find_best_match(active, stem_match, at_word_end=False)
            if not active:
                return _REJECTED if stem_match is None else ~stem_match
            state_id = state_ids.setdefault(
                (frozenset(active.items()), stem_match), len(states)
            )
            if state_id == len(states):
                states.append((active, stem_match))
            return state_id

        transitions = []
        while len(transitions) < len(states):
            active, stem_match = states[len(transitions)]
            # Insertions and substitutions apply to any letter, so compute them first and add exact matches per letter.
            edited = _add_deletion_closure(
                {},
                [
                    (dst, edits + 1)
                    for src, edits in active.items()
                    for dst in (src, *src.children.values())
                ],
            )
            row = [resolve_transition(edited, stem_match)] * (len(alphabet) + 2)
            row[_BOUNDARY] = resolve_transition(
                {}, find_best_match(active, stem_match, at_word_end=True)
            )
            matches = {}
            for node, edits in active.items():
                for letter, child in node.children.items():
                    matches.setdefault(letter, []).append((child, edits))
            for letter in sorted(matches):
                row[symbol_ids[letter]] = resolve_transition(
                    _add_deletion_closure(dict(edited), matches[letter]), stem_match
                )
            transitions.append(row)
        characters = map(chr, range(_UNICODE_PLANE_SIZE))
        symbols = [
            symbol_ids.get(char.lower(), _OTHER_LETTER) if char.isalnum() else _BOUNDARY
            for char in characters
        ]
        return cls(np.array(symbols, np.uint16), np.array(transitions, np.int32))

    def read(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop, closest term index (-1 if none) and edit distance of each alphanumeric token."""
        symbols = np.append(
            self.symbols.take(code_points, mode="clip"), np.uint16(_BOUNDARY)
        )
        boundaries = np.flatnonzero(np.diff(symbols != _BOUNDARY, prepend=False))
        starts, stops = boundaries[::2], boundaries[1::2]
        match_codes = np.full(len(starts), -1)
        word_indices = np.arange(len(starts))
        positions = starts
        states = _START
        while len(word_indices):
            states = self.moves[states, symbols[positions]]
            accepted = np.flatnonzero(states < 0)
            pending = np.flatnonzero(states > _REJECTED)
            match_codes[word_indices[accepted]] = ~states[accepted]
            word_indices = word_indices[pending]
            positions = positions[pending] + 1
            states = states[pending]
        return (
            starts,
            stops,
            np.where(match_codes < 0, -1, match_codes & 2**_TERM_BITS - 1),
            match_codes >> _TERM_BITS,
        )


def _build_trie(terms: Sequence[Term]) -> _Node:
    root = _Node(max_edits=max((term.max_edits for term in terms), default=0))
    for term_index, term in enumerate(terms):
        node = root
        for letter in term.text:
            node = node.children.setdefault(letter, _Node())
            node.max_edits = max(node.max_edits, term.max_edits)
        node.terms.append(term_index)
    return root


def _add_deletion_closure(
    distances: dict[_Node, int], candidates: list[tuple[_Node, int]]
) -> dict[_Node, int]:
    """Add the candidates and all nodes reachable by deletions to ``distances``, keeping the minimum edit distances."""
    while candidates:
        node, edits = candidates.pop()
        if edits < distances.get(node, node.max_edits + 1):
            distances[node] = edits
            if edits < node.max_edits:
                candidates += [(child, edits + 1) for child in node.children.values()]
    return distances
