"""A generative model that combines noisy labelling function (LF) votes into label probabilities.

Given the label, each LF depends on at most one other, as in a Chow-Liu tree (Chow and Liu, 1968).
This avoids counting correlated LFs as independent evidence. The model needs only the count of each
vote pattern, and is fitted by expectation maximisation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 100
# Weaker dependencies are not modelled: they could absorb agreement caused by the label itself.
_MIN_CORRELATION = 0.3
# Prior rates at which an LF fires on its own class and on the opposite class, and the strength of
# that prior as a pseudocount of documents.
_RIGHT_RATE = 0.3
_WRONG_RATE = 0.001
_PRIOR_DOCUMENTS = 2.0
_POSITIVE_CLASS_PRIOR = 0.1


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    Attributes:
        share: the fraction of documents with label 1.
        parents: the parent of each LF in the dependency tree; an independent LF is its own parent.
        rates: the probability that an LF fires, indexed by label, parent vote and LF.
        accuracies: the probability that each LF is correct when it fires.
        correlations: the within-class correlations between LFs.
    """

    share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        rates = self.rates[
            :, _get_parent_votes(fired, self.parents), np.arange(fired.shape[1])
        ]
        log_likelihood = np.log(np.where(fired, rates, 1 - rates)).sum(axis=2)
        return sigmoid(
            log_likelihood[1]
            - log_likelihood[0]
            + np.log(self.share / (1 - self.share))
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    fired: np.ndarray,
    counts: np.ndarray,
    known_labels: np.ndarray,
    polarities: np.ndarray,
) -> LabelModel:
    """Estimate the accuracies and correlations of the labelling functions.

    Args:
        fired: one row per vote pattern, true where an LF fires rather than abstains.
        counts: the number of documents each row represents.
        known_labels: the true label of those documents, or NaN if unknown. All may be NaN.
        polarities: the label, 0 or 1, that each LF votes for.
    """
    positive_votes = fired @ polarities
    negative_votes = fired @ (1 - polarities)
    posterior = (positive_votes + 0.01) / (positive_votes + negative_votes + 1)
    for _ in range(_ITERATIONS):
        soft_labels = np.where(np.isnan(known_labels), posterior, known_labels)
        model = _run_m_step(
            fired, np.stack([1 - soft_labels, soft_labels]) * counts, polarities
        )
        posterior = model.posterior(fired)
    return model


def _get_parent_votes(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (fired[:, parents] & (parents != np.arange(len(parents)))).astype(int)


def _run_m_step(
    fired: np.ndarray, weights: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Fit the most likely model given ``weights``, the document counts by label and vote pattern."""
    votes = fired.astype(float)
    class_counts = weights.sum(axis=1)
    prior_rates = np.where(polarities == np.array([[0], [1]]), _RIGHT_RATE, _WRONG_RATE)
    vote_counts = weights @ votes + _PRIOR_DOCUMENTS * prior_rates
    marginal_rates = vote_counts / (class_counts[:, None] + _PRIOR_DOCUMENTS)

    outcomes = np.stack([1 - votes, votes])
    joint = (
        np.einsum("yp,api,bpj->yabij", weights, outcomes, outcomes, optimize=True)
        + 1e-9
    )
    independent = joint.sum(2, keepdims=True) * joint.sum(1, keepdims=True)
    independent /= joint.sum((1, 2), keepdims=True)
    parents = _build_max_spanning_tree(
        (joint * np.log(joint / independent)).sum(axis=(0, 1, 2))
    )
    covariance = (joint - independent)[:, 1, 1].sum(axis=0)
    std = np.sqrt(np.maximum(np.diag(covariance), 1e-6))
    correlations = covariance / np.outer(std, std)
    lf_ids = np.arange(len(polarities))
    parents = np.where(
        np.abs(correlations[parents, lf_ids]) >= _MIN_CORRELATION, parents, lf_ids
    )

    parent_fired = _get_parent_votes(fired, parents)
    contexts = np.stack([1 - parent_fired, parent_fired])
    context_counts = np.einsum("yp,cpj->ycj", weights, contexts)
    context_votes = np.einsum("yp,cpj->ycj", weights, contexts * votes)
    return LabelModel(
        share=(class_counts[1] + _POSITIVE_CLASS_PRIOR) / (class_counts.sum() + 1),
        parents=parents,
        rates=(context_votes + _PRIOR_DOCUMENTS * marginal_rates[:, None])
        / (context_counts + _PRIOR_DOCUMENTS),
        accuracies=vote_counts[polarities, lf_ids] / vote_counts.sum(axis=0),
        correlations=correlations,
    )


def _build_max_spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0."""
    parents = np.zeros(len(mutual_info), int)
    visited = np.arange(len(mutual_info)) == 0
    while not visited.all():
        edge_weights = np.where(np.outer(visited, ~visited), mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], visited[child] = parent, True
    return parents
