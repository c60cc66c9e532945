"""Test linear-chain CRF inference against brute-force path enumeration."""

from itertools import product

import numpy as np
import pytest

from daybreak.llm import crf

LABELS = 3


def generate_chain(seed, lengths, first_label_bias=0.0):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(sum(lengths), LABELS)) * 2
    scores[:, 0] += first_label_bias * rng.integers(2, size=len(scores))
    is_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    return (
        crf.LinearChainCRF(scores.T.copy(), rng.normal(size=(LABELS, LABELS))),
        scores,
        is_start,
    )


def enumerate_paths(model, scores):
    paths = np.array(list(product(range(LABELS), repeat=len(scores))))
    transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    weights = np.exp(
        scores[np.arange(len(scores)), paths].sum(axis=1) + transition_scores
    )
    return paths, weights / weights.sum()


@pytest.mark.parametrize("lead", [0.0, 12.0])
def test_marginals_and_best_path_match_brute_force(lead):
    lengths = [1, 2, 7, 5, 1, 6] * 8
    model, scores, is_start = generate_chain(1, lengths, lead)
    marginals = model.marginals(scores, is_start)
    best_labels = model.best_labels(scores, is_start)
    for start, length in zip(np.flatnonzero(is_start), lengths):
        span = slice(start, start + length)
        paths, probs = enumerate_paths(model, scores[span])
        assert best_labels[span].tolist() == paths[probs.argmax()].tolist()
        np.testing.assert_allclose(
            marginals[span], np.tensordot(probs, np.eye(LABELS)[paths], 1)
        )


def test_evidence_propagates_through_long_uninformative_sequence():
    model = crf.LinearChainCRF(np.zeros((2, 1)), np.array([[0.0, -30.0], [-30.0, 0.0]]))
    scores = np.zeros((1000, 2))
    scores[500, 1] = np.log(3)
    np.testing.assert_allclose(
        model.marginals(scores, np.arange(1000) == 0)[:, 1], 0.75
    )


def test_log_likelihood_gradient_matches_finite_differences():
    model, scores, is_start = generate_chain(2, [5])
    labels = np.array([0, 2, 2, 1, 0])
    indices = np.arange(5)

    def log_likelihood(transitions):
        paths, probs = enumerate_paths(
            crf.LinearChainCRF(model.weights, transitions), scores
        )
        return np.log(probs[(paths == labels).all(axis=1)][0])

    _, gradient = model.gradient(
        crf.TrainingBatch(crf.SparseFeatures(indices, indices), labels, is_start)
    )
    perturbations = 1e-6 * np.eye(LABELS**2).reshape(-1, LABELS, LABELS)
    deltas = [
        log_likelihood(model.transitions + p) - log_likelihood(model.transitions)
        for p in perturbations
    ]
    np.testing.assert_allclose(gradient.ravel(), np.array(deltas) / 1e-6, atol=1e-4)
