"""SentencePiece encoding via a lookup table of distinct chunks, plus decoding.

Pieces never cross a whitespace marker, so a chunk (a word with its marker) has the same token ids
in any context. Each distinct chunk is tokenized once per corpus, and its ids are joined back by
position:

- The most frequent chunks form a size-limited lookup table that is broadcast.
- Occurrences of all other chunks are shuffled by chunk, and their ids are shuffled back to the
  documents. For that join, documents are stored as lookup table indices, about two bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct
from sentencepiece import SentencePieceProcessor

from farehouse.functions.columns import alias_columns
from farehouse.llm.batches import (
    RaggedArray,
    ragged_from_binary,
    ragged_from_lists,
    map_slices,
    sliced,
)
from farehouse.llm.chunks import (
    check_chunkable,
    from_varints,
    get_id_dtype,
    encode_chunks,
    split_into_chunks,
    to_varints,
)
from farehouse.llm.frames import sanitize_text
from farehouse.llm.vocabulary import get_most_frequent_words, count_words
from farehouse.storage.scratch import delete_materialized

# Sentinel index for a chunk that is not in the broadcast table; real indices start at 1.
_RARE_CHUNK_INDEX = 0
_CHUNK_INDEX_BATCH_BYTES = 1 << 20
_DOCUMENT_KEY = ["id_key", "text_key"]


class SentencePieceCodec:
    """Codec for a SentencePiece model with byte fallback whose pieces never cross word boundaries.

    The model file is read on the driver and shipped to the executors in the task closures.
    """

    def __init__(self, model_path: str):
        self._model = Path(model_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._model)
        check_chunkable(processor)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._id_type = get_id_dtype(processor)

    def encode(
        self,
        docs_df: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        add_begin: bool = False,
        add_end: bool = False,
        round_trip: bool = False,
        max_broadcast_chunks: int = 1 << 20,
    ) -> DataFrame:
        """Return each row's integer id and token ``ids``, identical to SentencePiece on the full text.

        ``round_trip`` adds a ``decoded`` column. It is equivalent to ``decode("ids")`` but avoids a
        second Python worker per task.

        Null and empty texts yield only the requested BOS and EOS ids. Every input row produces an
        output row, even if its id is null or duplicated. Other columns are ignored, and empty input
        gives empty output. ``max_broadcast_chunks`` affects the query plan but never the result.
        """
        if max_broadcast_chunks >= 1 << 21:
            raise ValueError("fewer than 2**21 chunks can be broadcast")
        texts_df = docs_df.select(
            col(id_col).alias("id"), sanitize_text(text_col).alias("text")
        )
        # A 32-bit hash is enough: it only has to distinguish different texts with a duplicate id.
        join_keys = alias_columns(
            id_key="nvl(bigint(id), xxhash64(text))", text_key="hash(text)"
        )
        texts_df = texts_df.select("*", *join_keys)
        common_chunks, common_ids = self._common_table(texts_df, max_broadcast_chunks)
        indexed_df = _encode_chunk_indices(texts_df, common_chunks).join(
            self._rare_ids(texts_df, common_chunks), _DOCUMENT_KEY, "left"
        )
        special_ids = [self.begin_id] * add_begin, [self.end_id] * add_end
        return self._assemble(
            indexed_df, common_ids, special_ids, round_trip
        ).withColumnRenamed("id", id_col)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids with SentencePiece. Null decodes to an empty string."""
        model = self._model

        @arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=model)
            return (
                _decode(processor, ragged_from_lists(id_lists)) for id_lists in batches
            )

        return decoded(ids)

    def _segmented(self, chunks_df: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Tokenize ``chunk`` and return ``keep_cols`` with the packed token ``ids``.

        Duplicate chunks within a batch are tokenized once, so sorted input avoids repeated work.
        """
        model = self._model

        def tokenize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            processor = SentencePieceProcessor(model_proto=model)
            for batch in sliced(batches, "chunk"):
                dict_encoded = batch["chunk"].dictionary_encode()
                ids = encode_chunks(processor, dict_encoded.dictionary).take(
                    dict_encoded.indices
                )
                yield batch.select(keep_cols).append_column("ids", ids)

        output_schema = (
            chunks_df.select(keep_cols).schema.toNullable().add("ids", "binary")
        )
        return chunks_df.mapInArrow(tokenize_batches, output_schema)

    def _common_table(
        self, texts_df: DataFrame, max_rows: int
    ) -> tuple[Broadcast, Broadcast]:
        """Broadcast the most frequent chunks and their packed token ids.

        Only chunks that occur at least twice within some task are considered.
        """
        counts_df = count_words(texts_df, split_into_chunks, least=2)
        top_chunks_df = get_most_frequent_words(counts_df, max_rows).withColumnRenamed(
            "word", "chunk"
        )
        table = self._segmented(top_chunks_df, ["chunk", "n"]).toArrow()
        table = table.sort_by([("n", "descending"), ("chunk", "ascending")])
        delete_materialized(counts_df)
        broadcast = texts_df.sparkSession.sparkContext.broadcast
        return broadcast(table["chunk"].combine_chunks()), broadcast(
            table["ids"].combine_chunks()
        )

    def _rare_ids(self, texts_df: DataFrame, common_chunks: Broadcast) -> DataFrame:
        """Return the packed token ids of each document's non-broadcast chunks, ordered by position."""

        def extract_rare_chunks(batch: pa.RecordBatch) -> list:
            chunks = split_into_chunks(batch["text"])
            rare = chunks.texts.where(
                (chunks.places_in(common_chunks.value) < 0)[chunks.texts.values]
            )
            join_keys = batch.select(_DOCUMENT_KEY).take(rare.owners()).columns
            return [*join_keys, rare.positions(), chunks.vocabulary.take(rare.values)]

        output_schema = "id_key long, text_key int, position long, chunk string"
        rare_chunks_df = map_slices(
            texts_df.drop("id"), extract_rare_chunks, output_schema
        )
        sorted_chunks_df = rare_chunks_df.hint(
            "rebalance", "chunk"
        ).sortWithinPartitions("chunk")
        ordered_ids = sort_array(collect_list(struct("position", "ids")))["ids"]
        return (
            self._segmented(sorted_chunks_df, [*_DOCUMENT_KEY, "position"])
            .repartition(*_DOCUMENT_KEY)
            .distinct()
            .groupBy(*_DOCUMENT_KEY)
            .agg(ordered_ids.alias("rare_ids"))
        )

    def _assemble(
        self,
        indexed_df: DataFrame,
        common_ids: Broadcast,
        special_ids: tuple[list, list],
        round_trip: bool,
    ) -> DataFrame:
        model, id_type = self._model, self._id_type
        packed_special_ids = pa.array(
            [np.array(ids, id_type).tobytes() for ids in special_ids], pa.binary()
        )

        def assemble_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            processor = SentencePieceProcessor(model_proto=model)
            for batch in sliced(batches, "numbers", _CHUNK_INDEX_BATCH_BYTES):
                ids = _gather_token_ids(
                    batch, common_ids.value, packed_special_ids, id_type
                )
                decoded = {"decoded": _decode(processor, ids)} if round_trip else {}
                yield pa.record_batch(
                    {"id": batch["id"], "ids": ids.to_lists(), **decoded}
                )

        output_schema = f"id {dict(indexed_df.dtypes)['id']}, ids array<int>"
        if round_trip:
            output_schema += ", decoded string"
        return indexed_df.select("id", "numbers", "rare_ids").mapInArrow(
            assemble_batches, output_schema
        )


def _gather_token_ids(
    batch: pa.RecordBatch, common_ids: pa.Array, special_ids: pa.Array, id_type: type
) -> RaggedArray:
    """Look up each chunk's token ids and wrap each document in the BOS and EOS ``special_ids``."""
    rare_ids = batch["rare_ids"].flatten().cast(pa.binary())
    table = pa.concat_arrays([common_ids, rare_ids, special_ids])
    chunk_indices, offsets = from_varints(batch["numbers"])
    rows = chunk_indices - 1
    rows[chunk_indices == _RARE_CHUNK_INDEX] = len(common_ids) + np.arange(
        len(rare_ids)
    )
    special_rows = np.tile([len(table) - 2, len(table) - 1], batch.num_rows)
    ids = ragged_from_binary(
        table.take(np.insert(rows, np.repeat(offsets, 2)[1:-1], special_rows)), id_type
    )
    return RaggedArray(
        ids.values.astype(np.int32), ids.offsets[offsets + 2 * np.arange(len(offsets))]
    )


def _decode(processor: SentencePieceProcessor, ids: RaggedArray) -> pa.Array:
    rows = (ids.values[start:stop].tolist() for start, stop in pairwise(ids.offsets))
    return pa.array([processor.decode(row) if row else "" for row in rows], pa.string())


def _encode_chunk_indices(texts_df: DataFrame, common_chunks: Broadcast) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> list:
        chunks = split_into_chunks(batch["text"])
        return [
            to_varints(chunks.texts.mapped(chunks.places_in(common_chunks.value) + 1))
        ]

    return map_slices(
        texts_df, encode_batch, "numbers binary", keep=["id", *_DOCUMENT_KEY]
    )
