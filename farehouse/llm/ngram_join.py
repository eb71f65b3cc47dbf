"""Join documents by the Jaccard similarity of their word n-grams, using MinHash LSH banding."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from farehouse.llm.batches import RaggedArray, lengths_to_offsets, slice_by_size
from farehouse.llm.frames import join_bloom_filtered, sanitize_text
from farehouse.llm.linking import Comparison, link_similar, count_intersections
from farehouse.llm.words import mix_hashes, split_at_whitespace
from farehouse.storage.scratch import materialize

# Sized so that a batch of n-grams stays in the CPU cache while all permutations are applied.
_NGRAMS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    def recall(self, jaccard: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - (1 - jaccard**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the longest bands that reach ``recall`` at ``threshold``, to minimize false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    required_hashes = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
    raise ValueError(f"this recall needs at least {required_hashes} hash functions")


def hash_ngram_sets(texts: pa.Array, n: int) -> RaggedArray:
    """Return the 64-bit hashes of each text's distinct n-grams.

    A text with fewer than ``n`` words is padded to a single n-gram.
    """
    tokenized = split_at_whitespace(pc.ascii_lower(texts))
    lengths = np.maximum(tokenized.texts.lengths, n)
    offsets = lengths_to_offsets(lengths)
    total_length = int(offsets[-1])
    padded = np.zeros(total_length + n - 1, np.uint64)
    positions = tokenized.texts.positions() + np.repeat(
        offsets[:-1], tokenized.texts.lengths
    )
    padded[positions] = tokenized.hashes()[tokenized.texts.values]
    hashes = np.ones(total_length, np.uint64)
    for shift in range(n):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift + total_length]
    in_bounds = np.ones(total_length, bool)
    for offset_from_end in range(1, n):
        in_bounds[offsets[1:] - offset_from_end] = False
    return RaggedArray(mix_hashes(hashes), offsets).where(in_bounds).distinct()


@dataclass(frozen=True)
class NgramJaccard:
    """Block on MinHash bands, then verify by exact Jaccard similarity of the full n-gram sets."""

    n: int
    threshold: float
    banding: Banding
    seed: int

    def sign(self, texts: pa.Array) -> tuple[list[bytes], pa.ListArray]:
        ngram_sets = hash_ngram_sets(texts, self.n)
        bands = self.banding.bands
        rows = self.banding.rows
        band_keys = np.arange(bands, dtype=np.uint64)[:, None]
        for minhashes in self._minima(ngram_sets, bands * rows).reshape(
            rows, bands, -1
        ):
            band_keys = mix_hashes(band_keys * _HASH_MULTIPLIER + minhashes)
        keys_per_text = RaggedArray(
            band_keys.T.ravel().view(np.int64), np.arange(len(texts) + 1) * bands
        )
        return (
            list(map(xxhash.xxh3_128_digest, ngram_sets.to_binary().to_pylist())),
            keys_per_text.to_lists(),
        )

    def _minima(self, ngram_sets: RaggedArray, n_hashes: int) -> np.ndarray:
        """Compute ``n_hashes`` MinHash values for each set.

        The n-grams are already hashed, so an odd multiplier is a good enough permutation.
        """
        multipliers = (
            np.random.default_rng(self.seed).integers(0, 2**32, n_hashes, np.uint32) | 1
        )
        minhashes = np.empty((n_hashes, len(ngram_sets.lengths)), np.uint32)
        for span in slice_by_size(ngram_sets.lengths, _NGRAMS_PER_BATCH):
            batch = ngram_sets.rows(range(span.start, span.stop))
            values = batch.values.astype(np.uint32)
            permuted = np.empty_like(values)
            for multiplier, row in zip(multipliers, minhashes):
                np.multiply(values, multiplier, out=permuted)
                np.minimum.reduceat(permuted, batch.offsets[:-1], out=row[span])
        return minhashes

    def compare(self, texts: pa.Array) -> Comparison:
        ngram_sets = hash_ngram_sets(texts, self.n)

        def compare_ranges(left: range, right: range) -> np.ndarray:
            left_sets = ngram_sets.rows(left)
            right_sets = ngram_sets.rows(right)
            intersection_sizes = count_intersections(left_sets, right_sets)
            return (
                intersection_sizes
                / (left_sets.lengths[:, None] + right_sets.lengths - intersection_sizes)
                >= self.threshold
            )

        return compare_ranges


def ngram_jaccard_join(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 192,
    block_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``threshold`` or more.

    Returns one row per distinct integer id: ``id_col``, ``n_links`` (the number of directly linked
    documents), ``class_id`` (the minimum id in the connected component) and ``kept`` (whether the
    document has that minimum id). A pair at the threshold is found with probability ``recall``, and
    more similar pairs with higher probability. Pairs below the threshold are never linked, because
    every candidate is verified on its full n-gram sets.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``n`` words
    matches only texts with the same words, so null, empty and blank texts match each other. Rows
    are deduplicated by id, keeping the text with the smallest hash. The null id is never linked.
    Other columns are ignored, and empty input produces empty output.
    """
    similarity = NgramJaccard(
        n, threshold, choose_banding(threshold, recall, max_hashes), seed
    )
    items = docs.select(col(id_col).cast("long"), sanitize_text(text_col)).toDF(
        "id", "payload"
    )
    items = items.withColumn("bytes", octet_length("payload"))
    return link_similar(items, similarity, block_rows).toDF(
        id_col, "n_links", "class_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Deduplicate ``docs``, keeping the minimum id in each cluster found by the n-gram join.

    All columns are preserved. Rows with the same id are kept or dropped together, and rows with a
    null id are always kept.
    """
    clusters = ngram_jaccard_join(docs, id_col, **options)
    duplicate_ids = clusters.where("NOT kept").select(
        col(id_col).cast(docs.schema[id_col].dataType)
    )
    return join_bloom_filtered(docs, materialize(duplicate_ids), [id_col], "left_anti")
