"""Test both similarity joins against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from farehouse.llm import sql
from farehouse.llm.cap_filters import CapFilters, design_filters
from farehouse.llm.components import connected_components
from farehouse.llm.ngram_join import choose_banding


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    filters = CapFilters(blocks=3, words=9, height=0.27, codes=1, seed=3)
    vectors = np.random.default_rng(0).standard_normal((200, 10))
    projection, subcodes = filters.code(0, 10)
    directions = np.array(
        [np.concatenate(choice) for choice in itertools.product(*subcodes)]
    )
    projected = vectors @ projection
    similarities = (
        projected @ directions.T / np.linalg.norm(projected, axis=1, keepdims=True)
    )
    assert np.allclose(np.linalg.norm(directions, axis=1), 1)
    assert (similarities >= 0.27).sum() > 500
    assert sorted(zip(*filters.decode(vectors, 0))) == sorted(
        zip(*np.nonzero(similarities >= 0.27))
    )


def test_codebook_grows_with_corpus_size_much_faster_than_per_vector_cost():
    small, large = (design_filters(n, 0.93, 0.999) for n in (10**4, 10**10))
    assert large.words**large.blocks > 10**5 * small.words**small.blocks
    assert large.codes < 10 * small.codes


def test_banding_reaches_target_recall_within_hash_budget():
    banding = choose_banding(0.8, 0.9999, 192)
    assert (banding.bands, banding.rows) == (31, 6)
    assert banding.recall(0.8) >= 0.9999 and banding.recall(0.3) < 0.03
    with pytest.raises(ValueError, match="needs at least"):
        choose_banding(0.01, 0.9999, 16)


def test_connected_components_on_long_shuffled_path(spark):
    path = random.Random(8).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(path)] + [(901, 900)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(range(1, 300), 0) | {901: 900}
