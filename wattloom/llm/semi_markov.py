"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed segment-level features.

A labelling splits a token sequence into entities of bounded length and single outside tokens. Its score is the sum
of each entity's feature weights for its label, plus a transition weight for each pair of adjacent entities.
Outside tokens score 0.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np

from wattloom.llm.arrays import concat_ranges
from wattloom.llm.learning import Adam

NUM_FEATURE_BUCKETS = 1 << 16
OUTSIDE = -1
# Tolerance for float32 rounding differences caused by summation order.
SLACK = 1e-3


class Segments(NamedTuple):
    """Candidate entities sorted by sequence, with their start token, length in tokens and feature buckets."""

    sequence: np.ndarray
    start: np.ndarray
    length: np.ndarray
    features: np.ndarray


class _Path(NamedTuple):
    score: float
    segment: int = -1
    kind: int = OUTSIDE
    previous: int = -1


@dataclass(frozen=True)
class SemiMarkovField:
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, segments: Segments, labels: np.ndarray, n_labels: int, epochs: int = 6
    ) -> "SemiMarkovField":
        """Fit the model by maximising the likelihood of ``labels``. Non-entity segments are labelled ``OUTSIDE``."""
        model = cls(
            np.zeros((NUM_FEATURE_BUCKETS, n_labels), np.float32),
            np.zeros((n_labels, n_labels)),
        )
        optimiser = Adam([model.weights, model.transitions], rate=0.1)
        rng = np.random.default_rng(0)
        _, first_rows, counts = np.unique(
            segments.sequence, return_index=True, return_counts=True
        )
        for epoch in range(epochs):
            for batch_indices in map(
                list, batched(rng.permutation(len(first_rows)), 64)
            ):
                rows = concat_ranges(first_rows[batch_indices], counts[batch_indices])
                sequence_ids = np.repeat(
                    np.arange(len(batch_indices)), counts[batch_indices]
                )
                batch = Segments(
                    sequence_ids, *(column[rows] for column in segments[1:])
                )
                optimiser.step(model.gradients(batch, labels[rows]), 1 - epoch / epochs)
        return model

    def scores(self, segments: Segments) -> np.ndarray:
        return sum(
            self.weights.take(buckets, axis=0) for buckets in segments.features.T
        )

    @cached_property
    def top_weights(self) -> np.ndarray:
        """The maximum weight of each feature bucket across all labels."""
        return self.weights.max(axis=1)

    def ceilings(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the maximum combined weight of ``features`` across labels. Each feature is a column of bucket ids."""
        return (
            sum(self.weights.take(buckets, axis=0) for buckets in features)
            .T.copy()
            .max(axis=0)
        )

    def may_win(self, upper_bounds: np.ndarray) -> np.ndarray:
        """Return whether segments with these score upper bounds could outscore outside tokens."""
        return upper_bounds > -float(self._best_joins().max()) - SLACK

    def _best_joins(self) -> np.ndarray:
        return self.transitions.max(axis=0, initial=0) + self.transitions.max(
            axis=1, initial=0
        )

    def expectations(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-label segment marginals and expected transition counts with the forward-backward algorithm."""
        n_tokens = (segments.start + segments.length).max()
        max_length = segments.length.max()
        shape = (
            n_tokens + max_length + 1,
            segments.sequence.max() + 1,
            len(self.transitions),
        )
        segment_index = segments.start, segments.length - 1, segments.sequence
        potentials = np.zeros((n_tokens, max_length, *shape[1:]))
        exp_transitions = np.exp(self.transitions)
        potentials[segment_index] = np.exp(self.scores(segments), dtype=np.float64)

        alpha_outside = np.ones((shape[1], 1))
        alpha_end = np.zeros(shape)
        alpha_start = np.zeros(shape)
        for token in range(n_tokens + 1):
            alpha_start[token] = alpha_outside + alpha_end[token] @ exp_transitions
            alpha_outside = alpha_outside + alpha_end[token].sum(axis=1, keepdims=True)
            if token < n_tokens:
                alpha_end[token + 1 : token + max_length + 1] += (
                    alpha_start[token] * potentials[token]
                )

        beta_outside = 1 / alpha_outside
        beta_start = np.zeros(shape)
        beta_end = np.ones(shape) * beta_outside
        for token in reversed(range(n_tokens)):
            beta_start[token] = (
                potentials[token] * beta_end[token + 1 : token + max_length + 1]
            ).sum(axis=0)
            beta_end[token] = beta_outside + beta_start[token] @ exp_transitions.T
            beta_outside = beta_outside + beta_start[token].sum(axis=1, keepdims=True)

        forward = alpha_start[segments.start, segments.sequence]
        backward = beta_end[segments.start + segments.length, segments.sequence]
        return (
            forward * potentials[segment_index] * backward,
            np.tensordot(alpha_end, beta_start, ([0, 1], [0, 1])) * exp_transitions,
        )

    def gradients(self, segments: Segments, labels: np.ndarray) -> list[np.ndarray]:
        """Compute negative log-likelihood gradients (expected minus observed counts) with L2 regularisation."""
        score_grad, transition_grad = self.expectations(segments)
        entity_rows = np.flatnonzero(labels != OUTSIDE)
        score_grad[entity_rows, labels[entity_rows]] -= 1
        label_by_end = {
            (
                segments.sequence[row],
                segments.start[row] + segments.length[row],
            ): labels[row]
            for row in entity_rows
        }
        for row in entity_rows:
            if (
                previous_label := label_by_end.get(
                    (segments.sequence[row], segments.start[row])
                )
            ) is not None:
                transition_grad[previous_label, labels[row]] -= 1
        is_significant = np.abs(score_grad).max(axis=1) > 1e-4
        weight_grad = np.zeros_like(self.weights)
        np.add.at(
            weight_grad,
            segments.features[is_significant],
            score_grad[is_significant, None].astype(np.float32),
        )
        return [
            weight_grad + 1e-2 * self.weights,
            transition_grad + 1e-2 * self.transitions,
        ]

    def decode(self, segments: Segments) -> list[tuple[int, int]]:
        """Run Viterbi decoding and return the best labelling's entities as (row in ``segments``, label) pairs.

        A candidate that scores below 0 even with the best transitions on both sides cannot outscore outside tokens,
        so it is pruned before the search. This removes most candidates.
        """
        scores = self.scores(segments)
        rows, labels = np.nonzero(scores + self._best_joins() > 0)
        starts = (segments.sequence[rows] << 32) + segments.start[rows]
        entities = zip(
            (starts + segments.length[rows]).tolist(),
            starts.tolist(),
            rows.tolist(),
            labels.tolist(),
        )

        paths, ends, best_so_far = [_Path(0.0)], [-1], [0]
        for end, start, row, label in sorted(entities):
            adjacent = range(bisect_left(ends, start), bisect_left(ends, start + 1))
            best_nonadjacent = best_so_far[adjacent.start - 1]
            candidates = [
                (paths[idx].score + self.transitions[paths[idx].kind, label], idx)
                for idx in adjacent
            ]
            score, previous = max(
                [(paths[best_nonadjacent].score, best_nonadjacent), *candidates]
            )
            paths.append(_Path(score + float(scores[row, label]), row, label, previous))
            ends.append(end)
            best_so_far.append(
                max(best_so_far[-1], len(paths) - 1, key=lambda idx: paths[idx].score)
            )

        decoded, path = [], paths[best_so_far[-1]]
        while path.kind != OUTSIDE:
            decoded.append((path.segment, path.kind))
            path = paths[path.previous]
        return decoded[::-1]
