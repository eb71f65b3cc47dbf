"""Test the hidden Markov model against brute-force path sums and the baseline against naive counts."""

import itertools
import math
import random

import numpy as np
import pytest

from farehouse.llm import hmm
from farehouse.llm.batches import RaggedArray, lengths_to_offsets
from farehouse.llm.hmm import Hmm, expected_counts, log10_likelihoods


@pytest.mark.parametrize("segment_length", [1, 2, 3, 5, 100])
def test_forward_backward_matches_brute_force_for_any_segment_length(segment_length):
    rng = np.random.default_rng(0)
    emission = rng.dirichlet([1] * 4, 3).T.copy()
    model = Hmm(rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), emission)
    sequences = [rng.integers(0, 4, length) for length in (1, 7, 3, 6, 2)]
    likelihoods = []
    counts = Hmm(np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3)))
    for symbols in sequences:
        paths = np.array(list(itertools.product(range(3), repeat=len(symbols))))
        path_probs = model.start[paths[:, 0]] * model.emission[symbols, paths].prod(
            axis=1
        )
        path_probs *= model.transition[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        likelihoods.append(math.log10(path_probs.sum()))
        posteriors = (path_probs / path_probs.sum())[:, None]
        np.add.at(counts.start, paths[:, :1], posteriors)
        np.add.at(counts.transition, (paths[:, :-1], paths[:, 1:]), posteriors)
        np.add.at(counts.emission, (symbols, paths), posteriors)

    batch = RaggedArray(
        np.concatenate(sequences), lengths_to_offsets(np.array([*map(len, sequences)]))
    )
    assert log10_likelihoods(model, batch, segment_length) == pytest.approx(likelihoods)
    assert expected_counts(model, batch, segment_length).stacked() == pytest.approx(
        counts.stacked()
    )


def test_long_low_probability_sequences_match_reference_forward_backward():
    rng = np.random.default_rng(4)
    # The last state is unreachable.
    transition = np.array([[0.999, 0.001, 0], [0.01, 0.99, 0], [0.2, 0.3, 0.5]])
    model = Hmm(np.array([0.3, 0.7, 0]), transition, rng.uniform(1, 2, (5, 3)) * 1e-60)
    sequences = [
        rng.integers(0, 5, length) for length in (1025, 1, 3003, 1024, 1280, 7)
    ]
    likelihoods = []
    counts = Hmm(np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3)))
    for symbols in sequences:
        forward = model.emission[symbols]
        scales = np.empty(len(symbols))
        for n in range(len(symbols)):
            forward[n] *= forward[n - 1] @ transition if n else model.start
            scales[n] = forward[n].sum()
            forward[n] /= scales[n]
        backward = np.ones_like(forward)
        for n in reversed(range(1, len(symbols))):
            weighted_backward = model.emission[symbols[n]] * backward[n] / scales[n]
            backward[n - 1] = transition @ weighted_backward
            counts.transition[:] += (
                np.outer(forward[n - 1], weighted_backward) * transition
            )
        likelihoods.append(np.log10(scales).sum())
        counts.start[:] += forward[0] * backward[0]
        np.add.at(counts.emission, symbols, forward * backward)

    batch = RaggedArray(
        np.concatenate(sequences), lengths_to_offsets(np.array([*map(len, sequences)]))
    )
    assert log10_likelihoods(model, batch) == pytest.approx(likelihoods, rel=1e-12)
    assert expected_counts(model, batch).stacked() == pytest.approx(
        counts.stacked(), rel=1e-10
    )


@pytest.mark.parametrize("recursion", [log10_likelihoods, expected_counts])
def test_skips_transfer_matrix_for_first_segment(recursion, monkeypatch):
    original_transfers, n_symbols = hmm._transfers, []

    def spy_transfers(model, segments):
        n_symbols.append(len(segments.symbols))
        return original_transfers(model, segments)

    monkeypatch.setattr(hmm, "_transfers", spy_transfers)
    model = Hmm(np.full(2, 0.5), np.full((2, 2), 0.5), np.ones((1, 2)))
    recursion(
        model,
        RaggedArray(np.zeros(40, int), lengths_to_offsets(np.array([4, 11, 25]))),
        10,
    )
    assert sum(n_symbols) == 1 + 15
