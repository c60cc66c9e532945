"""A linear-chain conditional random field: training, forward-backward and Viterbi in NumPy.

All functions operate on concatenated sequences. ``scores[t, label]`` is the sum of the feature
weights of token ``t``, and ``is_start[t]`` indicates whether that token starts a sequence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np

_LANE_TOKENS = 64
_CONVERGENCE_TOLERANCE = 1e-9


class SparseFeatures(NamedTuple):
    """Active features in coordinate format: token ``tokens[n]`` has feature index ``slots[n]``."""

    tokens: np.ndarray
    slots: np.ndarray


class TrainingBatch(NamedTuple):
    """A mini-batch of labelled sequences for one training step."""

    features: SparseFeatures
    labels: np.ndarray
    first: np.ndarray


@dataclass(frozen=True, eq=False)
class LinearChainCRF:
    """A CRF parameterised by ``weights[label, feature]`` and ``transitions[label, next_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: SparseFeatures, n_tokens: int) -> np.ndarray:
        """Compute the emission score for each token and label."""
        return np.column_stack(
            [
                np.bincount(features.tokens, row[features.slots], n_tokens)
                for row in self.weights
            ]
        )

    def marginals(self, scores: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Compute each token's marginal label probabilities using forward-backward."""
        alpha, emissions, beta = self._messages(scores, is_start)
        return _normalise_rows(alpha * emissions * beta)

    def best_labels(self, scores: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Decode the most likely label path for each sequence.

        If label 0 leads by more than the maximum gain from the incoming and outgoing transitions,
        every optimal path uses it. Viterbi therefore runs only on the remaining tokens and their
        immediate neighbours.
        """
        transitions = self.transitions
        incoming_gain = (transitions - transitions[:, :1]).max(axis=0)
        outgoing_gain = (transitions - transitions[0]).max(axis=1)
        max_gain = np.maximum(incoming_gain, 0) + np.maximum(outgoing_gain, 0)
        is_ambiguous = (
            scores[:, 1:] + max_gain[1:].astype(scores.dtype) >= scores[:, :1]
        ).any(axis=1)
        depends_on_prev = ~is_start & (is_ambiguous | np.roll(is_ambiguous, 1))
        decode_idx = np.flatnonzero(
            is_ambiguous | depends_on_prev | np.roll(depends_on_prev, -1)
        )
        masked_scores = scores[decode_idx].astype(np.float64)
        masked_scores[~is_ambiguous[decode_idx], 1:] = -np.inf
        labels = np.zeros(len(scores), np.int64)
        labels[decode_idx] = _viterbi(
            masked_scores, ~depends_on_prev[decode_idx], transitions
        )
        return labels

    def gradient(self, batch: TrainingBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradients with respect to emission scores and transitions."""
        features, labels, is_start = batch
        alpha, emissions, beta = self._messages(
            self.scores(features, len(labels)), is_start
        )
        one_hot = np.eye(len(self.transitions))[labels]
        next_idx = np.flatnonzero(~is_start)
        prev_factors = (alpha * emissions)[next_idx - 1]
        next_factors = (emissions * beta)[next_idx]
        exp_transitions = np.exp(self.transitions)
        prev_factors /= (prev_factors @ exp_transitions * next_factors).sum(
            axis=1, keepdims=True
        )
        return (
            one_hot - _normalise_rows(alpha * emissions * beta),
            one_hot[next_idx - 1].T @ one_hot[next_idx]
            - exp_transitions * (prev_factors.T @ next_factors),
        )

    def _messages(
        self, scores: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        is_end = np.roll(is_start, -1)
        return (
            _forward(emissions, is_start, exp_transitions),
            emissions,
            _forward(emissions[::-1], is_end[::-1], exp_transitions.T)[::-1],
        )


def fit(
    batches: Sequence[TrainingBatch],
    n_labels: int,
    n_features: int,
    epochs: int = 3,
    rate: float = 0.3,
) -> LinearChainCRF:
    """Maximise the conditional likelihood of the labels with AdaGrad."""
    model = LinearChainCRF(
        np.zeros((n_labels, n_features), np.float32), np.zeros((n_labels, n_labels))
    )
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones((n_labels, n_labels))
    active_features = [
        np.unique(batch.features.slots, return_inverse=True) for batch in batches
    ]
    for _ in range(epochs):
        for batch, (feature_idx, inverse_idx) in zip(batches, active_features):
            score_grad, transition_grad = model.gradient(batch)
            weight_grad = np.array(
                [
                    np.bincount(inverse_idx, grad[batch.features.tokens])
                    for grad in score_grad.T
                ]
            )
            weight_accumulator[:, feature_idx] += weight_grad**2
            model.weights[:, feature_idx] += (
                rate * weight_grad / np.sqrt(weight_accumulator[:, feature_idx])
            )
            transition_accumulator += transition_grad**2
            # Transitions need a higher learning rate: a token has only one, but dozens of features.
            model.transitions[:] += (
                3 * rate * transition_grad / np.sqrt(transition_accumulator)
            )
    return model


def _forward(
    emissions: np.ndarray, is_start: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Compute each token's forward message from the preceding tokens, up to a scale factor.

    To avoid a long Python loop on long texts, tokens are split into fixed-size lanes that are
    processed as one vectorised batch. Each lane's outgoing message propagates through the following
    lanes until the messages converge.
    """
    n_tokens, n_labels = emissions.shape
    padding = -n_tokens % _LANE_TOKENS
    emissions = np.pad(emissions, [(0, padding), (0, 0)], constant_values=1.0)
    emissions = np.ascontiguousarray(
        emissions.reshape(-1, _LANE_TOKENS, n_labels).transpose(1, 2, 0)
    )
    is_start = (
        np.pad(is_start, (0, padding), constant_values=True).reshape(-1, _LANE_TOKENS).T
    )

    messages = np.zeros_like(emissions)
    message = np.ones(emissions.shape[1:])
    lane_ids = np.arange(emissions.shape[2])
    active_lanes = slice(None)
    for step in cycle(range(_LANE_TOKENS)):
        message[:, is_start[step, active_lanes]] = 1.0
        has_changed = (
            np.abs(message - messages[step][:, active_lanes])
            > _CONVERGENCE_TOLERANCE * message
        ).any(axis=0)
        if not has_changed.any():
            return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_tokens]
        if not has_changed.all():
            active_lanes = lane_ids[active_lanes][has_changed]
            message = message[:, has_changed]
        messages[step][:, active_lanes] = message
        message = exp_transitions.T @ (message * emissions[step][:, active_lanes])
        message /= message.sum(axis=0)
        if step == _LANE_TOKENS - 1:
            active_lanes = (lane_ids[active_lanes] + 1) % len(lane_ids)


def _viterbi(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run a batched Viterbi pass over all sequences, sorted longest first, then backtrack."""
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(is_start))
    order = np.argsort(-lengths)
    starts, lengths = starts[order], lengths[order]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    path_scores = scores.copy()
    for step in range(1, len(batch_sizes)):
        idx = starts[: batch_sizes[step]] + step
        path_scores[idx] += (path_scores[idx - 1, :, None] + transitions).max(axis=1)
    labels = path_scores.argmax(axis=1)
    for step in range(len(batch_sizes) - 1, 0, -1):
        idx = starts[: batch_sizes[step]] + step
        labels[idx - 1] = (path_scores[idx - 1] + transitions.T[labels[idx]]).argmax(
            axis=1
        )
    return labels


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
