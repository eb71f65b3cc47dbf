"""Document quality classification using k-nearest neighbours in a latent semantic (LSA) space."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import (
    RaggedArray,
    ragged_from_binary,
    map_slices,
    score_slices,
)
from farehouse.llm.frames import (
    get_consistent_targets,
    sample_examples,
    sanitize_text,
    with_texts,
)
from farehouse.llm.words import split_at_whitespace

# A word's shape is a bitmask of the character classes it contains, with an extra bit for symbols.
_CHAR_CLASSES = [
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b".?",
    b",;:'\"()-",
]
_NUM_WORD_SHAPES = 2 << len(_CHAR_CLASSES)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                1 << bit
                for bit, char_class in enumerate(_CHAR_CLASSES)
                if byte in char_class
            ),
            _NUM_WORD_SHAPES // 2,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_TERMS = 1024
_REPEAT = _NUM_WORD_SHAPES
_FIRST_WORD = _NUM_WORD_SHAPES + 1
_BLOCK_ROWS = 256
_TIE_TOLERANCE = 1e-9


def count_terms(texts: pa.Array) -> np.ndarray:
    """Count the hashed words and word shapes in each text.

    An extra term counts consecutive duplicate words, because the word that is repeated differs
    from one spam page to the next.
    """
    words = split_at_whitespace(texts)
    if not len(words.vocabulary):
        return np.zeros((len(texts), _NUM_TERMS), np.int64)
    word_bytes = ragged_from_binary(words.vocabulary)
    shapes = np.bitwise_or.reduceat(
        _BYTE_TO_CHAR_CLASS[word_bytes.values], word_bytes.offsets[:-1]
    )
    hash_buckets = _FIRST_WORD + (words.hashes() % (_NUM_TERMS - _FIRST_WORD)).astype(
        np.int64
    )
    word_ids, offsets = words.texts
    is_repeat = np.zeros(len(word_ids) + 1, bool)
    is_repeat[1:-1] = word_ids[1:] == word_ids[:-1]
    is_repeat[offsets] = False
    row_start = words.texts.owners() * _NUM_TERMS
    size = len(texts) * _NUM_TERMS
    counts = np.bincount(row_start + hash_buckets[word_ids], minlength=size)
    counts += np.bincount(row_start + shapes[word_ids], minlength=size)
    counts += np.bincount(row_start[is_repeat[:-1]] + _REPEAT, minlength=size)
    return counts.reshape(-1, _NUM_TERMS)


def _split_into_blocks(texts: pa.Array) -> list[pa.Array]:
    return [
        texts[start : start + _BLOCK_ROWS]
        for start in range(0, len(texts), _BLOCK_ROWS)
    ]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 1e-9, norms, np.inf)


@dataclass(frozen=True)
class LatentSpace:
    """IDF weights and the top singular vectors onto which TF-IDF vectors are projected."""

    idf: np.ndarray
    directions: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Project ``count_terms`` rows to unit vectors, or to zero if orthogonal to the space."""
        return _l2_normalize(_compute_tfidf(counts, self.idf) @ self.directions)


def _compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def predict_knn(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the mean label of each vector's nearest examples, weighted by cosine similarity.

    Examples tied with the k-th neighbour are included, and those with non-positive similarity are
    ignored. A vector with no neighbours falls back to the mean label, or 0.5 if there are no labels.
    """
    if not len(labels):
        return np.full(len(vectors), 0.5)
    similarities = vectors @ examples.T
    kth_index = max(len(labels) - neighbours, 0)
    min_similarity = (
        np.partition(similarities, kth_index, axis=1)[:, [kth_index]] - _TIE_TOLERANCE
    )
    rows, neighbour_indices = np.nonzero(
        similarities >= np.maximum(min_similarity, _TIE_TOLERANCE)
    )
    weights = similarities[rows, neighbour_indices]
    total_weight = np.bincount(rows, weights, len(vectors))
    positive_weight = np.bincount(
        rows, weights * labels[neighbour_indices], len(vectors)
    )
    return np.where(
        total_weight > 0,
        positive_weight / np.where(total_weight > 0, total_weight, 1),
        labels.mean(),
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted latent space and a broadcast of the training vectors and their labels."""

    space: LatentSpace
    examples: Broadcast

    def probability(self, text_col: str = "text", neighbours: int = 9) -> Column:
        """Return the probability that a text is high quality, using exact k-NN search in blocks.

        Null and blank texts have no neighbours and fall back to the fraction of positive examples.
        """
        space, examples = self.space, self.examples

        def score_texts(texts: pa.Array) -> np.ndarray:
            vectors = (
                space.embed(count_terms(block)) for block in _split_into_blocks(texts)
            )
            return np.concatenate(
                [predict_knn(block, *examples.value, neighbours) for block in vectors]
            )

        return score_slices(sanitize_text(text_col), score_texts)


def train_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 8192,
    dimensions: int = 48,
) -> QualityModel:
    """Train a quality model on ``docs_df``, given 0/1 labels for a subset in ``labels_df``.

    Document frequencies are computed over all of ``docs_df``. The singular vectors and k-NN
    examples come from a hash-based sample of at most ``max_examples`` labelled documents, which
    limits the broadcast size.

    Null texts are treated as empty. Labels that are null, conflicting or match no document are
    ignored, and examples are deduplicated by id. Other columns are ignored. With no examples, as
    with empty input, every text scores 0.5.
    """
    idf = _compute_idf(docs_df.select(sanitize_text(text_col).alias("text")))
    sampled_df = sample_examples(
        get_consistent_targets(labels_df, id_col, label_col), max_examples
    )
    counts, targets = _collect_example_counts(
        with_texts(sampled_df, docs_df, id_col, text_col)
    )
    blocks = np.array_split(counts, len(counts) // _BLOCK_ROWS + 1)
    gram = sum(
        tfidf.T @ tfidf for tfidf in (_compute_tfidf(block, idf) for block in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    space = LatentSpace(
        idf, eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:].copy()
    )
    vectors = np.vstack([space.embed(block) for block in blocks])
    return QualityModel(
        space, docs_df.sparkSession.sparkContext.broadcast((vectors, targets))
    )


def _compute_idf(texts_df: DataFrame) -> np.ndarray:
    def compute_doc_freqs(batch: pa.RecordBatch) -> list:
        doc_freqs = sum(
            (count_terms(block) > 0).sum(axis=0)
            for block in _split_into_blocks(batch["text"])
        )
        return [np.arange(_NUM_TERMS), doc_freqs, np.full(_NUM_TERMS, batch.num_rows)]

    partial_counts_df = map_slices(
        texts_df, compute_doc_freqs, "term long, holders long, documents long"
    )
    idf = np.ones(_NUM_TERMS)
    for term, doc_freq, num_docs in (
        partial_counts_df.groupBy("term").sum("holders", "documents").collect()
    ):
        idf[term] += np.log((1 + num_docs) / (1 + doc_freq))
    return idf


def _collect_example_counts(examples_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    def pack_term_counts(batch: pa.RecordBatch) -> list:
        counts = np.vstack(
            [count_terms(b).astype(np.int32) for b in _split_into_blocks(batch["text"])]
        )
        return [
            RaggedArray(
                counts.ravel(), np.arange(len(counts) + 1) * _NUM_TERMS
            ).to_binary()
        ]

    counts_df = map_slices(
        examples_df, pack_term_counts, "counts binary", keep=["id", "target"]
    )
    deduplicated_df = counts_df.groupBy("id", "target").agg(
        F.max("counts").alias("counts")
    )
    table = deduplicated_df.toArrow().sort_by("id")
    counts = ragged_from_binary(table["counts"].combine_chunks(), np.int32).values
    return counts.reshape(-1, _NUM_TERMS), table["target"].to_numpy()
