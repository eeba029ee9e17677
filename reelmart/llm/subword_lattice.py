"""Lattice of all segmentations of words into the pieces of a subword vocabulary (Kudo, 2018)."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from reelmart.llm.words import interval_mask, offsets_to_segment_ids, join_with_spaces

# Flattens the head of the Zipf distribution used to convert ranks to probabilities.
_RANK_SHIFT = 10
_END_PROBABILITY = 1e-3


@dataclass(frozen=True)
class UnigramModel:
    """Unigram language model that samples pieces independently until an end-of-sequence token.

    The end token is the last entry in ``probabilities``. Pieces are UTF-8 bytes, and each word
    starts with a space. Every single byte is a piece, so any text can be segmented.
    """

    pieces: tuple[bytes, ...]
    probabilities: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> UnigramModel:
        """Build a model from relative weights; missing single bytes get the minimum weight."""
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([byte]): min_weight for byte in range(256)} | weights
        normalized = np.array([*weights.values()]) / sum(weights.values())
        return cls(
            tuple(weights),
            np.append(normalized * (1 - _END_PROBABILITY), _END_PROBABILITY),
        )

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log-probabilities. BPE scores are integers that only rank the pieces, so
        they are converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(
                np.argsort(np.argsort(-scores, kind="stable")) + _RANK_SHIFT
            )
        weights = Counter()
        for piece_id, weight in zip(ids, np.exp(scores).tolist()):
            weights[
                processor.id_to_piece(piece_id).replace("▁", " ").encode()
            ] += weight
        return cls.of(dict(weights))

    @cached_property
    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """The trie's transitions and the piece id at each node (-1 if none).

        Transitions are keyed by ``256 * node + byte``, and the n-th transition leads to node n.
        """
        transitions, node_to_piece = {}, {}
        for piece_id, piece in enumerate(self.pieces):
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            node_to_piece[node] = piece_id
        piece_ids = np.full(len(transitions) + 1, -1)
        piece_ids[[*node_to_piece]] = [*node_to_piece.values()]
        return pd.Index([*transitions]), piece_ids


class Lattice:
    """Segmentation lattice with one edge for each occurrence of a piece in the given words.

    The lattice splits into independent segments wherever no piece spans two adjacent bytes, which
    includes every word boundary. The forward and backward passes are vectorized across segments.
    """

    def __init__(self, words: pa.Array, model: UnigramModel):
        utf8, space_offsets = join_with_spaces(words)
        text = np.frombuffer(utf8, np.uint8)
        self._word_of = offsets_to_segment_ids(space_offsets)
        self._n_words = len(words)
        self._n_pieces = len(model.probabilities)
        n_bytes = space_offsets[-1]
        transitions, node_to_piece = model.trie
        word_ends = space_offsets[1:][self._word_of]
        starts = np.arange(n_bytes)
        nodes = np.zeros(n_bytes, np.int64)
        edges = []
        for length in count(1):
            nodes = transitions.get_indexer(256 * nodes + text[starts + length - 1]) + 1
            is_match = node_to_piece[nodes] >= 0
            edges.append(
                (
                    starts[is_match],
                    starts[is_match] + length,
                    node_to_piece[nodes[is_match]],
                )
            )
            can_extend = (nodes > 0) & (starts + length < word_ends[starts])
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            if not len(starts):
                break
        starts, stops, piece_ids = map(np.concatenate, zip(*edges))

        self._is_cut = ~interval_mask(starts + 1, stops, n_bytes + 1)
        self._cuts = np.flatnonzero(self._is_cut)
        self._part_of = offsets_to_segment_ids(self._cuts)
        # Edges with the same length and end offset within their segments have distinct endpoints
        # and do not depend on each other, so they can be processed in one vectorized step.
        step_keys = (
            (stops - self._cuts[self._part_of[starts]]) * (length + 1) + stops - starts
        )
        order = np.argsort(
            step_keys.astype(np.min_scalar_type(step_keys.max(initial=0))),
            kind="stable",
        )
        self._starts = starts[order]
        self._stops = stops[order]
        self._pieces = piece_ids[order]
        self._logs = np.log(model.probabilities)[self._pieces]
        bounds = np.append(
            np.flatnonzero(np.diff(step_keys[order], prepend=-1)), len(order)
        )
        self._turns = np.column_stack([bounds[:-1], bounds[1:]])

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, step_bounds: np.ndarray
    ) -> tuple:
        """Return the total log-weight of paths reaching each position and each edge in its segment."""
        log_weights = np.append(np.full(len(self._is_cut), -np.inf), 0.0)
        sources = np.where(self._is_cut[sources], -1, sources)
        for start, stop in step_bounds:
            path_scores = log_weights[sources[start:stop]] + self._logs[start:stop]
            log_weights[targets[start:stop]] = np.logaddexp(
                log_weights[targets[start:stop]], path_scores
            )
        return log_weights, log_weights[sources]

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all segmentations."""
        forward, _ = self._sweep(self._starts, self._stops, self._turns)
        return np.bincount(
            self._word_of[self._cuts[:-1]], forward[self._cuts[1:]], self._n_words
        )

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by ``word_counts``."""
        forward, log_alpha = self._sweep(self._starts, self._stops, self._turns)
        _, log_beta = self._sweep(self._stops, self._starts, self._turns[::-1])
        log_normalizer = forward[self._cuts[1:]][self._part_of[self._starts]]
        posterior = np.exp(log_alpha + self._logs + log_beta - log_normalizer)
        edge_counts = posterior * word_counts[self._word_of[self._starts]]
        return np.bincount(self._pieces, edge_counts, self._n_pieces)
