"""Locality-sensitive filters from random product codes (Becker, Ducas, Gama, Laarhoven, 2016).

A filter is a direction that matches the unit vectors in the spherical cap around it. A code holds
every concatenation of one codeword per block, so a few hundred inner products describe millions of
filters, and list decoding finds a vector's matching filters without enumerating the others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from farehouse.llm.batches import RaggedArray, lengths_to_offsets

_BLOCK_WIDTH = 24
_FEWEST_WORDS, _MOST_WORDS = 32, 1024
# Expected per vector and code: matching filters, and collisions with unrelated vectors in them.
_LIST_SIZE = 1.0
_TARGET_RANDOM_COLLISIONS = 0.05
_CALIBRATION_PAIRS = 4096
_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class CapFilters:
    """``codes`` independent product codes of ``blocks`` blocks with ``words`` codewords each.

    Each code first randomly projects vectors of any dimension onto a sphere of fixed dimension, so
    the probability that two vectors share a filter depends only on the angle between them.
    """

    blocks: int
    words: int
    height: float
    codes: int
    seed: int

    def code(self, code_index: int, input_dim: int) -> tuple[np.ndarray, np.ndarray]:
        """Generate one code's projection matrix for ``input_dim`` and its per-block codebooks."""
        rng = np.random.default_rng([self.seed, 1 + code_index])
        codebooks = rng.standard_normal(
            (self.blocks, self.words, _BLOCK_WIDTH), np.float32
        )
        projection = rng.standard_normal(
            (input_dim, self.blocks * _BLOCK_WIDTH), np.float32
        )
        return projection, _l2_normalize(codebooks) / np.float32(math.sqrt(self.blocks))

    def decode(
        self, vectors: np.ndarray, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter IDs of all vector-filter matches in one code."""
        projection, codebooks = self.code(code_index, vectors.shape[1])
        projected = _l2_normalize(vectors.astype(np.float32) @ projection)
        subvectors = projected.reshape(-1, self.blocks, _BLOCK_WIDTH).transpose(1, 0, 2)
        batch_size = _SCORES_PER_BATCH // (self.blocks * self.words)
        rows, filter_ids = [], []
        for start in range(0, len(vectors), batch_size):
            scores = subvectors[:, start : start + batch_size] @ codebooks.transpose(
                0, 2, 1
            )
            batch_rows, batch_filter_ids = _list_decode(scores, self.height)
            rows.append(batch_rows + start)
            filter_ids.append(batch_filter_ids)
        return np.concatenate(rows), np.concatenate(filter_ids)


def design_filters(
    num_vectors: int, cosine: float, recall: float, seed: int = 0
) -> CapFilters:
    """Tune filters so that a pair with similarity ``cosine`` collides with probability ``recall``.

    The code size grows with ``num_vectors`` to keep random collisions per vector constant. The
    number of codes is derived from one code's recall on simulated pairs at exactly that similarity.
    """
    num_filters = num_vectors * _LIST_SIZE**2 / _TARGET_RANDOM_COLLISIONS
    num_blocks = max(2, math.ceil(math.log(num_filters, _MOST_WORDS)))
    num_codewords = max(_FEWEST_WORDS, math.ceil(num_filters ** (1 / num_blocks)))
    dim = num_blocks * _BLOCK_WIDTH
    filters = CapFilters(
        num_blocks,
        num_codewords,
        _compute_cap_height(_LIST_SIZE / num_codewords**num_blocks, dim),
        1,
        seed,
    )

    rng = np.random.default_rng(seed)
    first, noise = _l2_normalize(
        rng.standard_normal((2, _CALIBRATION_PAIRS, 8 * dim), np.float32)
    )
    orthogonal = _l2_normalize(
        noise - first * (first * noise).sum(axis=1, keepdims=True)
    )
    second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
    matches = [
        set(zip(*map(np.ndarray.tolist, filters.decode(vectors, 0))))
        for vectors in (first, second)
    ]
    num_collisions = len({row for row, _ in matches[0] & matches[1]})
    collisions_lower_bound = num_collisions - 2 * math.sqrt(num_collisions)
    if collisions_lower_bound <= 0:
        raise ValueError(f"a cosine of {cosine} is too low for cap filters")
    num_codes = math.log1p(-recall) / math.log1p(
        -collisions_lower_bound / _CALIBRATION_PAIRS
    )
    return replace(filters, codes=math.ceil(num_codes))


def _list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate matching filters block by block, pruning prefixes that cannot reach the threshold."""
    _, num_vectors, num_codewords = scores.shape
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=0) - threshold
    rows = np.flatnonzero(slack >= 0)
    remaining_slack = slack[rows]
    filter_ids = np.zeros(len(rows), np.int64)
    for block_scores, block_max in zip(scores, max_scores):
        candidate_rows, codeword_ids = np.nonzero(
            block_scores >= (block_max - slack)[:, None]
        )
        score_gaps = (
            block_max[candidate_rows] - block_scores[candidate_rows, codeword_ids]
        )
        candidate_counts = np.bincount(candidate_rows, minlength=num_vectors)
        branches = RaggedArray(
            np.repeat(np.arange(len(rows)), candidate_counts[rows]),
            lengths_to_offsets(candidate_counts[rows]),
        )
        candidates = (
            lengths_to_offsets(candidate_counts)[rows[branches.values]]
            + branches.positions()
        )
        is_feasible = score_gaps[candidates] <= remaining_slack[branches.values]
        parents = branches.values[is_feasible]
        candidates = candidates[is_feasible]
        rows = rows[parents]
        remaining_slack = remaining_slack[parents] - score_gaps[candidates]
        filter_ids = filter_ids[parents] * num_codewords + codeword_ids[candidates]
    return rows, filter_ids


def _compute_cap_height(area_fraction: float, dim: int) -> float:
    """Return the inner-product threshold whose cap covers ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 200_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dim - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
