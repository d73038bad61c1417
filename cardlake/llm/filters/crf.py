"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

With two labels, each forward or backward message is a scalar: the log-odds of label 1. All sequences
are processed together, one position at a time. See Lafferty, McCallum and Pereira (ICML 2001).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cardlake.llm.support.batches import lengths_to_offsets
from cardlake.llm.support.lbfgs import minimize


class SequenceLayout:
    """Boundary masks and traversal order for concatenated sequences of the given lengths."""

    def __init__(self, lengths: np.ndarray) -> None:
        offsets = lengths_to_offsets(lengths)
        from_start = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        from_end = np.repeat(lengths, lengths) - 1 - from_start
        self.has_previous = from_start > 0
        self.has_next = from_end > 0
        self.forward_steps = _group_by_distance(from_start)
        self.backward_steps = _group_by_distance(from_end)

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Stack a bias term with the current, previous and next item's features, zero-padded at sequence boundaries."""
        prev_features = np.roll(features, 1, axis=0) * self.has_previous[:, None]
        next_features = np.roll(features, -1, axis=0) * self.has_next[:, None]
        return np.hstack(
            [np.ones((len(features), 1)), features, prev_features, next_features]
        )


@dataclass(frozen=True)
class BinaryCrf:
    """``weights`` map features to the emission score of label 1; ``transitions[i, j]`` scores label j following i."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        layout: SequenceLayout,
        penalty: float,
    ) -> BinaryCrf:
        """Maximize the mean conditional log-likelihood per item, with L2 regularization of strength ``penalty``."""

        def unpack_model(parameters: np.ndarray) -> BinaryCrf:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        next_idx = np.flatnonzero(layout.has_previous)
        observed = np.append(
            labels @ features,
            np.bincount(2 * labels[next_idx - 1] + labels[next_idx], minlength=4),
        )
        n_items = max(len(labels), 1)

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, marginals, transition_counts = unpack_model(
                parameters
            ).infer(features, layout)
            expected = np.append(marginals @ features, transition_counts)
            loss = (
                log_partition - parameters @ observed
            ) / n_items + penalty / 2 * parameters @ parameters
            return loss, (expected - observed) / n_items + penalty * parameters

        return unpack_model(minimize(loss_and_gradient, np.zeros(len(observed))))

    def infer(
        self, features: np.ndarray, layout: SequenceLayout
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run forward-backward and return the log partition, label-1 marginals and expected transition counts."""
        emissions = features @ self.weights
        scores = self.transitions
        forward = _pass_messages(emissions, scores, layout.forward_steps, -1)
        backward = _pass_messages(emissions, scores.T, layout.backward_steps, 1)
        marginals = np.exp(-np.logaddexp(0, emissions - forward - backward))

        alpha = forward[layout.has_next]
        beta = backward[layout.has_previous]
        to_zero = np.logaddexp(scores[0, 0], alpha + scores[1, 0])
        log_partition = to_zero.sum() + np.logaddexp(0, forward[~layout.has_next]).sum()
        to_one = np.logaddexp(scores[0, 1], alpha + scores[1, 1]) + beta
        log_norm = np.logaddexp(to_zero, to_one)
        transition_counts = [
            [
                np.exp(i * alpha + scores[i, j] + j * beta - log_norm).sum()
                for j in (0, 1)
            ]
            for i in (0, 1)
        ]
        return log_partition, marginals, np.array(transition_counts)


def _pass_messages(
    emissions: np.ndarray, scores: np.ndarray, steps: list[np.ndarray], offset: int
) -> np.ndarray:
    """Return each item's log-odds from its emission score and all items before (``offset`` -1) or after (+1) it."""
    log_odds = emissions.copy()
    (score_00, score_01), (score_10, score_11) = scores.tolist()
    for indices in steps:
        message = log_odds[indices + offset]
        log_odds[indices] += np.logaddexp(score_01, message + score_11) - np.logaddexp(
            score_00, message + score_10
        )
    return log_odds


def _group_by_distance(distances: np.ndarray) -> list[np.ndarray]:
    """Group item indices by increasing distance, starting at 1."""
    return np.split(
        np.argsort(distances, kind="stable"), np.cumsum(np.bincount(distances))
    )[1:-1]
