"""Test toxicity and quality classifiers on held-out accuracy and against reference calculations.

The toxic and low-quality texts are synthetic.
"""

import random

import numpy as np
import pytest

from farehouse.llm import queries
from farehouse.llm.label_model import fit_label_model
from farehouse.llm.quality import predict_knn

CLASSIFIERS = [
    pytest.param(queries.toxicity_scores, "toxic", (5, 0), 0.5, id="toxicity"),
    pytest.param(queries.quality_scores, "quality", (4, 2), 0.7, id="quality"),
]


def test_label_model_learns_accuracies_and_downweights_correlated_votes_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    vote_rates = np.array([[0.01, 0.02, 0.02, 0.1, 0.3], [0.7, 0.6, 0.5, 0.5, 0.03]])
    votes = rng.random((len(y_true), 5)) < vote_rates[y_true.astype(int)]
    votes = np.column_stack([votes, votes[:, 3]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    polarities = np.array([1, 1, 1, 1, 0, 1])
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), polarities)

    accuracies = [
        (y_true[votes[:, i]] == polarity).mean()
        for i, polarity in enumerate(polarities)
    ]
    assert model.share == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(accuracies, abs=0.06)
    assert model.correlations[3, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.1
    correlated_pattern = np.array([[False, False, False, True, False, True]])
    observed_rate = y_true[(votes == correlated_pattern).all(axis=1)].mean()
    assert model.posterior(correlated_pattern) == pytest.approx(
        [observed_rate], abs=0.1
    )


def test_knn_weights_by_similarity_and_includes_ties():
    examples = np.array([[1.0, 0], [0.6, 0.8], [0.6, -0.8], [0, 1], [-1, 0]])
    labels = np.array([1.0, 0, 1, 0, 0])
    predictions = predict_knn(
        np.array([[1.0, 0], [0, 0]]), examples, labels, neighbours=2
    )
    assert predictions == pytest.approx([(1 + 0.6) / (1 + 0.6 + 0.6), labels.mean()])


def test_knn_matches_brute_force_reference():
    rng = np.random.default_rng(3)
    vectors = rng.random((50, 8))
    examples = rng.random((300, 8))
    labels = rng.integers(0, 2, 300)
    similarities = vectors @ examples.T
    nearest = np.argsort(-similarities, axis=1)[:, :9]
    expected = np.average(
        labels[nearest], 1, np.take_along_axis(similarities, nearest, 1)
    )
    assert predict_knn(vectors, examples, labels, 9) == pytest.approx(expected)
