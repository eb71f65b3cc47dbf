"""Near-duplicate detection for embeddings using spherical-cap filters and exact cosine checks."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farehouse.functions.columns import alias_columns
from farehouse.llm.batches import RaggedArray, ragged_from_lists, lengths_to_offsets
from farehouse.llm.cap_filters import CapFilters, design_filters
from farehouse.llm.linking import Comparison, link_similar
from farehouse.llm.words import mix_hashes


def _group_unit_vectors(
    payloads: pa.StructArray,
) -> dict[bytes, tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and unit vectors of valid payloads, grouped by dimension and scope."""
    components = ragged_from_lists(payloads.field("vector"))
    scopes = payloads.field("scope").to_pylist()
    rows_by_group = defaultdict(list)
    for row, group_key in enumerate(zip(components.lengths.tolist(), scopes)):
        rows_by_group[group_key].append(row)
    groups = {}
    for (dim, scope), rows in rows_by_group.items():
        indices = components.offsets[rows, None] + np.arange(dim)
        vectors = components.values[indices].astype(np.float64)
        max_abs = np.abs(vectors).max(axis=1, initial=0)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        if scope is not None and is_valid.any():
            # Scale first to avoid overflow and underflow when the components are squared.
            scaled = vectors[is_valid] / max_abs[is_valid, None]
            unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
            groups[f"{dim} {scope}".encode()] = np.array(rows)[is_valid], unit_vectors
    return groups


@dataclass(frozen=True)
class ScopedCosine:
    """Uses cap filters as blocking keys and verifies pairs by double-precision cosine similarity."""

    filters: CapFilters
    threshold: float

    def sign(self, payloads: pa.Array) -> tuple[list[bytes | None], pa.ListArray]:
        fingerprints = [None] * len(payloads)
        row_ids = [np.zeros(0, np.int64)]
        keys = [np.zeros(0, np.uint64)]
        for group_key, (rows, unit_vectors) in _group_unit_vectors(payloads).items():
            for row, unit_vector in zip(rows, unit_vectors):
                fingerprints[row] = xxhash.xxh3_128_digest(
                    group_key + unit_vector.tobytes()
                )
            for code in range(self.filters.codes):
                matched, directions = self.filters.decode(unit_vectors, code)
                salt = np.uint64(xxhash.xxh3_64_intdigest(group_key, code))
                row_ids.append(rows[matched])
                keys.append(mix_hashes(directions.astype(np.uint64) ^ salt))
        row_ids = np.concatenate(row_ids)
        keys = np.concatenate(keys).view(np.int64)
        offsets = lengths_to_offsets(np.bincount(row_ids, minlength=len(payloads)))
        return (
            fingerprints,
            RaggedArray(keys[np.argsort(row_ids, kind="stable")], offsets).to_lists(),
        )

    def compare(self, payloads: pa.Array) -> Comparison:
        groups = list(_group_unit_vectors(payloads).values())
        group_ids, positions = np.zeros((2, len(payloads)), np.int64)
        for group_id, (rows, _) in enumerate(groups):
            group_ids[rows], positions[rows] = group_id, np.arange(len(rows))

        def are_similar(left: range, right: range) -> np.ndarray:
            left, right = np.array(left), np.array(right)
            linked = np.zeros((len(left), len(right)), bool)
            for group_id in set(group_ids[left].tolist()):
                vectors = groups[group_id][1]
                left_mask = group_ids[left] == group_id
                right_mask = group_ids[right] == group_id
                cosines = (
                    vectors[positions[left[left_mask]]]
                    @ vectors[positions[right[right_mask]]].T
                )
                linked[np.ix_(left_mask, right_mask)] = cosines >= self.threshold
            return linked

        return are_similar


def find_embedding_near_duplicates(
    vectors: DataFrame,
    threshold: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scope_col: str | None = None,
    recall: float = 0.999,
    block_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and the same ``scope_col``.

    Returns one row per distinct integer id: ``id_col``, ``n_links`` (number of direct links),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether the vector
    has that id). Each vector is assigned to the bucket of every filter it passes. A pair at the
    threshold shares a bucket with probability ``recall``, and a more similar pair with higher
    probability. Pairs below the threshold are never linked.

    A vector has no links if it is null, empty or zero, if a component is null or not finite, or if
    its id or scope is null. Vectors of different dimensions are never linked. Rows are deduplicated
    by id, keeping the row with the smallest hash. Other columns are ignored, and empty input
    produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    is_float32 = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    typed_df = vectors.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
        (col(scope_col).cast("string") if scope_col else lit("")).alias("scope"),
    )
    max_scope_size = (
        typed_df.groupBy("scope").count().agg(F.max("count")).first()[0] or 1
    )
    filters = design_filters(max_scope_size, threshold, recall, seed)
    size_expr = f"{4 if is_float32 else 8} * nvl(array_size(vector), 0)"
    items = typed_df.select(
        "id", *alias_columns(payload="struct(scope, vector)", bytes=size_expr)
    )
    links = link_similar(items, ScopedCosine(filters, threshold), block_rows)
    return links.withColumnRenamed("id", id_col)
