"""Fuzzy term matching by intersecting Levenshtein automata with a trie of lexicon terms."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

MAX_EDITS = 2
# Minimum term lengths that allow one and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (4, 9)
BAND_WIDTH = 2 * MAX_EDITS + 1
WORDS_PER_BATCH = 4_096


class Term(NamedTuple):
    """A lexicon entry: a lowercase word, or a stem that matches any word starting with it."""

    text: str
    is_stem: bool = False
    weight: float = 1.0
    misspelled_weight: float = 0.75


class LevenshteinAutomaton:
    """Universal (word-independent) Levenshtein automaton for up to ``MAX_EDITS`` edits.

    After ``d`` input characters, a state holds the input's edit distances to the word's prefixes of
    length ``d - MAX_EDITS`` to ``d + MAX_EDITS``. A transition takes one bit per prefix in the next
    band, set if that prefix ends with the current character. State 0 is the initial state.
    """

    def __init__(self):
        distance_cap = MAX_EDITS + 1
        states = [(*[distance_cap] * MAX_EDITS, *range(distance_cap))]
        state_ids, transitions = {states[0]: 0}, []
        for state in states:
            for bits in range(2**BAND_WIDTH):
                row = [distance_cap]
                for cell, above in enumerate((*state[1:], distance_cap)):
                    diagonal = state[cell] + 1 - (bits >> cell & 1)
                    row.append(min(diagonal, above + 1, row[-1] + 1, distance_cap))
                next_state = tuple(row[1:])
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                transitions.append(state_ids[next_state])
        self.moves = np.array(transitions).reshape(len(states), -1)
        self.distances = np.array(states, np.int8)
        self.least_distance = self.distances.min(axis=1)


class TermTrie:
    """A trie of terms, stored in level order so that each node's children are contiguous."""

    def __init__(self, terms: Sequence[Term]):
        prefixes = {
            term.text[:end] for term in terms for end in range(len(term.text) + 1)
        }
        nodes = sorted(prefixes | {""}, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(nodes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in nodes[1:]], np.int64)
        self._automaton = LevenshteinAutomaton()
        self._depth = len(nodes[-1])
        self._letters = np.array(
            [0, *(ord(prefix[-1]) for prefix in nodes[1:])], np.uint32
        )
        self._child_counts = np.bincount(parents, minlength=len(nodes))
        self._first_children = 1 + lengths_to_offsets(self._child_counts)[:-1]
        # Per node: the stem and whole word ending there, and the max edits allowed in its subtree.
        self._stems, self._words = np.full((2, len(nodes)), -1)
        self._allowances = np.zeros(len(nodes), np.int8)
        for term_id, term in enumerate(terms):
            path = [node_ids[term.text[:end]] for end in range(len(term.text) + 1)]
            (self._stems if term.is_stem else self._words)[path[-1]] = term_id
            self._allowances[path] = self._allowances[path].clip(
                min=allowed_edits(len(term.text))
            )

    def nearest(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest term's index (-1 if none) and edit distance for each word.

        Each word is ``code_points[start:end]``. Ties prefer the longer term, then a whole word over
        a stem, then the term listed later.
        """
        best_terms = np.full(len(starts), -1)
        best_edits = np.full(len(starts), MAX_EDITS + 1)
        for batch_start in range(0, len(starts), WORDS_PER_BATCH):
            batch = slice(batch_start, batch_start + WORDS_PER_BATCH)
            for word_ids, term_ids, distances in self._walk(
                code_points, starts[batch], ends[batch]
            ):
                order = np.lexsort((-term_ids, distances))
                word_ids, best_idx = np.unique(
                    batch_start + word_ids[order], return_index=True
                )
                term_ids = term_ids[order[best_idx]]
                distances = distances[order[best_idx]]
                better = distances <= best_edits[word_ids]
                best_terms[word_ids[better]], best_edits[word_ids[better]] = (
                    term_ids[better],
                    distances[better],
                )
        return best_terms, best_edits

    def _walk(self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Yield (word ids, term ids, edits) breadth-first, pruning branches that cannot match."""
        automaton = self._automaton
        lengths = ends - starts
        prefix_lens = np.minimum(lengths, self._depth + MAX_EDITS)
        word_chars = np.zeros((self._depth + BAND_WIDTH, len(starts)), np.uint32)
        word_chars[
            concat_ranges(MAX_EDITS, prefix_lens), lengths_to_segment_ids(prefix_lens)
        ] = code_points[concat_ranges(starts, prefix_lens)]

        word_ids = np.arange(len(starts))
        nodes = states = np.zeros(len(starts), np.int64)
        for depth in range(1, self._depth + 1):
            counts = self._child_counts[nodes]
            nodes = concat_ranges(self._first_children[nodes], counts)
            word_ids = np.repeat(word_ids, counts)
            states = np.repeat(states, counts)
            node_chars = self._letters[nodes]
            bits = np.zeros(len(nodes), np.uint8)
            for cell in range(BAND_WIDTH):
                bits |= (
                    word_chars[depth - 1 + cell].take(word_ids) == node_chars
                ).view(np.uint8) << cell
            states = automaton.moves.take(states << BAND_WIDTH | bits)
            active = np.flatnonzero(
                automaton.least_distance[states] <= self._allowances[nodes]
            )
            word_ids = word_ids[active]
            nodes = nodes[active]
            states = states[active]

            at_stem = np.flatnonzero(self._stems[nodes] >= 0)
            at_word = np.flatnonzero(self._words[nodes] >= 0)
            at_word = at_word[np.abs(lengths[word_ids[at_word]] - depth) <= MAX_EDITS]
            end_cells = lengths[word_ids[at_word]] - depth + MAX_EDITS
            for term_by_node, candidates, edits in (
                (self._stems, at_stem, automaton.least_distance[states[at_stem]]),
                (self._words, at_word, automaton.distances[states[at_word], end_cells]),
            ):
                is_match = edits <= allowed_edits(depth)
                yield word_ids[candidates[is_match]], term_by_node[
                    nodes[candidates[is_match]]
                ], edits[is_match]


def allowed_edits(term_length: int) -> int:
    """Return the maximum edit distance allowed for a term of the given length."""
    return sum(term_length >= threshold for threshold in EDIT_LENGTH_THRESHOLDS)
