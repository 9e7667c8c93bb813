"""Fuzzy term lookup by intersecting a trie with Levenshtein automata.

Each word's automaton is stored as one bit mask per edit count: bit ``j`` is set if the word's first
``j`` letters match the current trie path within that many edits (Wu and Manber, 1992). All words in a
batch traverse the trie breadth-first, and a path is pruned once its automaton has no active states.
Only bits near the current depth can be set, so the masks use a sliding window and terms can be any length.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from capstrata.llm.arrays import (
    flatten_code_points,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

NO_TERM = -1

# Minimum word lengths for allowing one and two edits, respectively.
_EDIT_LENGTH_THRESHOLDS = (4, 9)
_MASK_BATCH_SIZE = 1 << 18
# Masks are 32 bits wide, so shift them by _SLIDE_BY when the traversal reaches bit _SLIDE_AT.
_SLIDE_AT, _SLIDE_BY = 24, 16


class Lexicon:
    """A trie of distinct, non-empty terms. Edit distance ties resolve to the earlier term."""

    def __init__(self, terms: Sequence[str]):
        if not all(terms):
            raise ValueError("a term needs a letter")
        self.longest = max(map(len, terms), default=0)
        letters, parents, term_nodes, active_terms = (
            [0],
            [],
            [0] * len(terms),
            range(len(terms)),
        )
        for depth in range(self.longest):
            active_terms = {
                i: (term_nodes[i], ord(terms[i][depth]))
                for i in active_terms
                if len(terms[i]) > depth
            }
            # Sort the edges so that siblings are contiguous and ordered by parent.
            node_by_edge = {
                edge: node
                for node, edge in enumerate(
                    sorted(set(active_terms.values())), len(letters)
                )
            }
            parents += [parent for parent, _ in node_by_edge]
            letters += [letter for _, letter in node_by_edge]
            for i, edge in active_terms.items():
                term_nodes[i] = node_by_edge[edge]
        self.alphabet, self.letter = np.unique(
            np.array(letters, np.uint32), return_inverse=True
        )
        self.n_children = np.bincount(np.array(parents, int), minlength=len(letters))
        self.first_child = lengths_to_offsets(self.n_children)[:-1] + 1
        self.term = np.full(len(letters), NO_TERM)
        self.term[term_nodes] = np.arange(len(terms))

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term (or ``NO_TERM``) and the edit distance.

        Words of 4 or more letters allow one edit. Words of 9 or more allow two if the first letter matches.
        """
        best_matches = np.full(len(words), np.iinfo(np.int64).max)
        batch_size = _MASK_BATCH_SIZE // len(self.alphabet) + 1
        for start in range(0, len(words), batch_size):
            self._walk(
                words.slice(start, batch_size), best_matches[start : start + batch_size]
            )
        edits, term_idx = np.divmod(best_matches, len(self.term))
        has_match = edits <= len(_EDIT_LENGTH_THRESHOLDS)
        return np.where(has_match, term_idx, NO_TERM), np.where(has_match, edits, 0)

    def _letter_masks(
        self, code_points: np.ndarray, lengths: np.ndarray, bit_offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-letter masks of 1-based positions and its end-of-word bit."""
        letter_idx = np.searchsorted(self.alphabet, code_points).clip(
            max=len(self.alphabet) - 1
        )
        positions = concat_ranges(np.ones_like(lengths), lengths) - bit_offset
        is_valid = (
            (self.alphabet[letter_idx] == code_points)
            & (positions > 0)
            & (positions < 32)
        )
        flat_idx = (lengths_to_row_indices(lengths) * len(self.alphabet) + letter_idx)[
            is_valid
        ]
        masks = np.bincount(
            flat_idx, 1 << positions[is_valid], len(lengths) * len(self.alphabet)
        )
        end_bits = np.uint32(1) << (lengths - bit_offset).clip(0, 31).astype(np.uint32)
        return masks.astype(np.uint32).reshape(len(lengths), -1), end_bits

    def _walk(self, words: pa.Array, best_matches: np.ndarray) -> None:
        code_points, lengths = flatten_code_points(words)
        depth = bit_offset = 0
        masks, end_bits = self._letter_masks(code_points, lengths, bit_offset)
        word_idx = np.flatnonzero(
            lengths <= self.longest + len(_EDIT_LENGTH_THRESHOLDS)
        )
        max_edits = np.searchsorted(
            _EDIT_LENGTH_THRESHOLDS, lengths[word_idx], "right"
        ).astype(np.int8)
        nodes = np.zeros(len(word_idx), np.int64)
        states = [
            np.full(len(word_idx), (2 << edits) - 1, np.uint32)
            for edits in range(len(_EDIT_LENGTH_THRESHOLDS) + 1)
        ]
        while len(word_idx):
            if depth - bit_offset == _SLIDE_AT:
                bit_offset, states = bit_offset + _SLIDE_BY, [
                    state >> _SLIDE_BY for state in states
                ]
                masks, end_bits = self._letter_masks(code_points, lengths, bit_offset)
            depth += 1
            fan_out = self.n_children[nodes]
            nodes = concat_ranges(self.first_child[nodes], fan_out)
            word_idx, max_edits, *prev_states = (
                np.repeat(column, fan_out) for column in (word_idx, max_edits, *states)
            )
            match_mask = masks[word_idx, self.letter[nodes]]
            if depth == 1:
                max_edits = np.where(
                    match_mask & 2, max_edits, np.minimum(max_edits, 1)
                )
            states = [prev_states[0] << 1 & match_mask]
            for fewer_edits, same_edits in zip(prev_states, prev_states[1:]):
                states.append(
                    same_edits << 1 & match_mask
                    | fewer_edits
                    | (fewer_edits | states[-1]) << 1
                )
            active = np.flatnonzero(
                np.choose(max_edits, states) & (2 * end_bits[word_idx] - 1)
            )
            word_idx, nodes, max_edits, *states = (
                column[active] for column in (word_idx, nodes, max_edits, *states)
            )
            terminal = np.flatnonzero(self.term[nodes] != NO_TERM)
            for edits, state in enumerate(states):
                hits = terminal[
                    (state[terminal] & end_bits[word_idx[terminal]] != 0)
                    & (max_edits[terminal] >= edits)
                ]
                np.minimum.at(
                    best_matches,
                    word_idx[hits],
                    edits * len(self.term) + self.term[nodes[hits]],
                )
