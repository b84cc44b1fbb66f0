"""Marginalize over all segmentations of words into subword pieces from a fixed vocabulary.

A word's segmentations form a lattice with a node after each character and an arc for each matching
piece. Traversal is vectorized across many words, one character position at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import sentencepiece

WORD_START = "\u2581"

_CODE_POINTS = 0x110000
_NONE = -1


class Vocabulary:
    """A trie of reversed pieces. Out-of-vocabulary characters map to the id ``unknown``."""

    def __init__(self, pieces: Sequence[str]) -> None:
        self.pieces = list(pieces)
        self.unknown = len(pieces)
        self.size = len(pieces) + 1
        edges: dict[int, int] = {}
        state_to_piece = {}
        for piece_id, piece in enumerate(pieces):
            state = 0
            for char in reversed(piece):
                state = edges.setdefault(
                    state * _CODE_POINTS + ord(char), len(edges) + 1
                )
            state_to_piece[state] = piece_id
        keys = sorted(edges)
        self._keys = np.array([*keys, np.iinfo(np.int64).max])
        self._targets = np.array([edges[key] for key in keys], np.int64)
        self._piece_at = np.array(
            [state_to_piece.get(state, _NONE) for state in range(len(edges) + 1)]
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load the pieces that can occur in a lowercase word from a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_token_checks = (model.is_byte, model.is_control, model.is_unknown)
        ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        )
        pieces = map(model.id_to_piece, ids)
        return cls([x for x in pieces if x == x.lower() and WORD_START not in x[1:]])

    def pieces_ending(
        self, chars: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the ids of the pieces of length 1, 2, ... that end at each index in ``ends``.

        ``max_lengths`` limits the piece length at each index. An id of -1 means no match.
        """
        ids_by_length = []
        active = np.arange(len(ends))
        states = np.zeros(len(ends), np.int64)
        while len(active):
            keys = states * _CODE_POINTS + chars[ends[active] - len(ids_by_length)]
            edges = np.searchsorted(self._keys, keys)
            found = self._keys[edges] == keys
            active = active[found]
            states = self._targets[edges[found]]
            ids_by_length.append(np.full(len(ends), _NONE, np.int32))
            ids_by_length[-1][active] = self._piece_at[states]
            can_extend = max_lengths[active] > len(ids_by_length)
            active = active[can_extend]
            states = states[can_extend]
        ids_by_length[0][ids_by_length[0] == _NONE] = self.unknown
        return np.stack(ids_by_length, axis=1)


class Lattice:
    """Segmentation lattice for one or more words, each prefixed with the word-start marker."""

    def __init__(self, words: Sequence[str], vocabulary: Vocabulary) -> None:
        text = WORD_START + WORD_START.join(words)
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self._last = np.cumsum(lengths) - 1
        node_to_word = np.repeat(np.arange(len(words)), lengths)
        # Node i follows character i, and the extra node -1 is the start node shared by all words.
        depth = np.arange(len(chars)) - (self._last - lengths)[node_to_word]
        self._nodes = np.argsort(
            depth.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        depth = depth[self._nodes]
        piece_ids = vocabulary.pieces_ending(chars, self._nodes, depth)
        rows, length_indices = np.nonzero(piece_ids != _NONE)
        self._targets = self._nodes[rows]
        self._sources = np.where(
            length_indices + 1 < depth[rows], self._targets - length_indices - 1, -1
        )
        self._first_arc = np.r_[0, np.cumsum(np.bincount(rows))]
        self._first_node = np.cumsum(np.bincount(depth))
        self.pieces, self.words = (
            piece_ids[rows, length_indices],
            node_to_word[self._targets],
        )

    def log_likelihoods(self, arc_scores: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood, given a row of log probabilities per arc."""
        return self._forward(arc_scores)[self._last]

    def posteriors(self, arc_scores: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each arc is part of its word's segmentation."""
        log_alpha = self._forward(arc_scores)
        arc_probs = np.exp(
            log_alpha[self._sources] + arc_scores - log_alpha[self._targets]
        )
        node_probs = np.zeros_like(log_alpha)
        node_probs[self._last] = 1
        for _, arcs in reversed(list(self._levels())):
            arc_probs[arcs] *= node_probs[self._targets[arcs]]
            node_probs[self._sources[arcs]] += arc_probs[arcs]
        return arc_probs

    def _forward(self, arc_scores: np.ndarray) -> np.ndarray:
        """Compute each node's forward score: the log of the total probability of paths to it."""
        log_alpha = np.zeros((len(self._nodes) + 1, *arc_scores.shape[1:]))
        for nodes, arcs in self._levels():
            path_scores = log_alpha.take(self._sources[arcs], axis=0) + arc_scores[arcs]
            arc_offsets = self._first_arc[nodes] - arcs.start
            log_alpha[self._nodes[nodes]] = np.logaddexp.reduceat(
                path_scores, arc_offsets
            )
        return log_alpha

    def _levels(self) -> Iterator[tuple[slice, slice]]:
        """Yield slices for the nodes at each character position and their incoming arcs."""
        for start, stop in zip(self._first_node, self._first_node[1:]):
            yield slice(start, stop), slice(
                self._first_arc[start], self._first_arc[stop]
            )
