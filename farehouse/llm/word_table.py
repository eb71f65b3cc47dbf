"""A distributed word vector table that serves lookups and additive updates for blocks of texts.

Words are hash-partitioned into shards, each stored as one ``(shard, vectors)`` row. Data exchanged
between a block and a shard is also packed into one row, so frequent words do not become hot keys
and shuffles move few rows. Vectors are shuffled as float32 and accumulated as float64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from farehouse.llm.batches import RaggedArray, ragged_from_binary, sliced
from farehouse.storage.scratch import materialize, delete_materialized

UPDATES_SCHEMA = "shard long, size long, places binary, vectors binary"
_VECTOR_DTYPE = np.float32
_MENTIONS_PER_SHARD = 1 << 17
_MATRIX_ROWS_PER_SHARD = 1 << 11


def unpack_vectors(packed: pa.Array, dim: int) -> np.ndarray:
    """Deserialize a binary ``vectors`` column into a matrix with one row per vector."""
    return ragged_from_binary(packed, _VECTOR_DTYPE).values.reshape(-1, dim)


def _pack_vectors(vectors: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return RaggedArray(
        np.asarray(vectors, _VECTOR_DTYPE).ravel(), offsets * vectors.shape[1]
    ).to_binary()


def build_table(
    mentions: DataFrame, initializer: Callable[[pa.Array, np.ndarray], np.ndarray]
) -> tuple[DataFrame, DataFrame]:
    """Assign each word in ``(block, slot, word, n)`` an index in a shard and an initial vector.

    Returns the requests and the table, both materialized. A request lists a block's ``slots`` whose
    words belong to one shard, their indices in it (``places``) and their ``counts`` (sums of ``n``).
    Mentions with an ``n`` of zero go into separate requests, where ``counted`` is false.

    Args:
        initializer: returns initial vectors given words and their counts.
    """

    def build_shard(shard_mentions: pa.Table) -> pa.Table:
        batch = pa.concat_batches(shard_mentions.to_batches())
        keys = 2 * batch["block"].to_numpy() + (batch["n"].to_numpy() > 0)
        order = np.argsort(keys, kind="stable")
        batch = batch.take(order)
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        words = batch["word"].dictionary_encode()
        indices = words.indices.to_numpy()
        counts = np.bincount(indices, batch["n"].to_numpy()).astype(np.int64)
        offsets = np.append(starts, len(indices))
        vectors = initializer(words.dictionary, counts).astype(_VECTOR_DTYPE).tobytes()
        return pa.table(
            {
                "shard": batch["shard"].take(starts),
                "block": batch["block"].take(starts),
                "counted": batch["n"].to_numpy()[starts] > 0,
                "size": np.full(len(starts), len(counts)),
                "slots": RaggedArray(batch["slot"].to_numpy(), offsets).to_binary(),
                "places": RaggedArray(indices, offsets).to_binary(),
                "counts": RaggedArray(counts[indices], offsets).to_binary(),
                "vectors": [vectors] + [None] * (len(starts) - 1),
            }
        )

    shard = pmod(xxhash64("word"), lit(mentions.count() // _MENTIONS_PER_SHARD + 1))
    shards = mentions.withColumn("shard", shard).groupBy("shard")
    schema = (
        f"{UPDATES_SCHEMA}, block long, counted boolean, slots binary, counts binary"
    )
    combined_df = materialize(shards.applyInArrow(build_shard, schema))
    requests = materialize(combined_df.drop("vectors"))
    table = materialize(combined_df.select("shard", "vectors").dropna())
    delete_materialized(combined_df)
    return requests, table


def lookup_vectors(requests: DataFrame, table: DataFrame, dim: int) -> DataFrame:
    """Add word ``vectors`` to each request. Shards missing from the table yield zero vectors."""

    def lookup_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        indices, offsets = ragged_from_binary(
            shard_requests["places"].combine_chunks(), np.int32
        )
        shard_vectors = unpack_vectors(shard["vectors"].combine_chunks(), dim)
        vectors = (
            shard_vectors.take(indices, axis=0)
            if len(shard_vectors)
            else np.zeros((len(indices), dim))
        )
        return shard_requests.append_column("vectors", _pack_vectors(vectors, offsets))

    shards = requests.groupBy("shard").cogroup(
        filter_word_shards(table).groupBy("shard")
    )
    return shards.applyInArrow(
        lookup_shard, f"{requests.schema.toDDL()}, vectors binary"
    )


def build_word_updates(
    requests: pa.RecordBatch, slot_vectors: np.ndarray
) -> pa.RecordBatch:
    """Build ``UPDATES_SCHEMA`` rows that route a block's vectors to its requested words' shards."""
    slots, offsets = ragged_from_binary(requests["slots"], np.int32)
    destinations = requests.select(["shard", "size", "places"])
    return destinations.append_column(
        "vectors", _pack_vectors(slot_vectors.take(slots, axis=0), offsets)
    )


def build_matrix_updates(matrix: np.ndarray) -> pa.RecordBatch:
    """Build ``UPDATES_SCHEMA`` rows for a bounded-size matrix, summed under negative shard ids."""
    nonzero_rows = np.flatnonzero(matrix.any(axis=1))
    shards, starts = np.unique(
        nonzero_rows // _MATRIX_ROWS_PER_SHARD, return_index=True
    )
    indices = (nonzero_rows % _MATRIX_ROWS_PER_SHARD).astype(np.int32)
    offsets = np.append(starts, len(nonzero_rows))
    return pa.record_batch(
        {
            "shard": ~shards,
            "size": np.full(len(shards), _MATRIX_ROWS_PER_SHARD),
            "places": RaggedArray(indices, offsets).to_binary(),
            "vectors": _pack_vectors(matrix[nonzero_rows], offsets),
        }
    )


def sum_updates(updates: DataFrame, dim: int) -> DataFrame:
    """Sum updates into a materialized table. Each task holds one shard's sums at a time."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in sliced(batches, "vectors") for row in batch.to_pylist()
        )
        for (shard, size), shard_updates in groupby(
            rows, lambda row: (row["shard"], row["size"])
        ):
            sums = np.zeros((size, dim))
            for update in shard_updates:
                indices = np.frombuffer(update["places"], np.int32)
                sums[indices] += np.frombuffer(
                    update["vectors"], _VECTOR_DTYPE
                ).reshape(-1, dim)
            yield pa.record_batch(
                {"shard": [shard], "vectors": [sums.astype(_VECTOR_DTYPE).tobytes()]}
            )

    partitioned_df = updates.repartition("shard").sortWithinPartitions("shard")
    return materialize(
        partitioned_df.mapInArrow(sum_partition, "shard long, vectors binary")
    )


def filter_word_shards(table: DataFrame) -> DataFrame:
    """Return only the word shards, excluding those from ``build_matrix_updates``."""
    return table.where("shard >= 0")


def collect_matrix(table: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Collect the summed ``build_matrix_updates`` shards into a matrix on the driver."""
    matrix = np.zeros(shape)
    for shard, vectors in table.where("shard < 0").collect():
        rows = matrix[~shard * _MATRIX_ROWS_PER_SHARD :][:_MATRIX_ROWS_PER_SHARD]
        rows[:] = np.frombuffer(vectors, _VECTOR_DTYPE).reshape(-1, shape[1])[
            : len(rows)
        ]
    return matrix
