"""Test chunk-table encoding against SentencePiece encoding of the full text."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from farehouse.errors import SetupError
from farehouse.llm import chunks, queries
from farehouse.llm.batches import RaggedArray, ragged_from_binary, ragged_from_lists

CHARACTERS = st.sampled_from(" \n\r\t▁the.é😀") | st.characters(codec="utf-8")


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    tokenizer_dir = Path(os.environ[queries.TOKENIZER_DIR_ENV_VAR])
    return SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.SENTENCEPIECE_MODEL_FILE)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(CHARACTERS), min_size=1))
def test_chunked_encoding_matches_full_text_encoding(library, texts):
    chunked = chunks.split_into_chunks(pa.array(texts))
    ids = ragged_from_binary(
        chunks.encode_chunks(library, chunked.vocabulary).take(chunked.texts.values),
        np.uint16,
    )
    ids_per_text = RaggedArray(ids.values, ids.offsets[chunked.texts.offsets])
    assert ids_per_text.to_lists().to_pylist() == library.encode(texts)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**21 - 1) | st.sampled_from([127, 128, 16383, 16384]))
    )
)
def test_row_numbers_round_trip_through_varints(rows):
    row_numbers = ragged_from_lists(pa.array(rows, pa.list_(pa.int32())))
    assert (
        chunks.from_varints(chunks.to_varints(row_numbers)).to_lists().to_pylist()
        == rows
    )


def test_decodes_token_ids_and_returns_empty_string_for_null_or_empty_arrays(
    spark, library
):
    rows = [(None,), ([],), ([2],), (library.encode(" two\nlines 😀"),)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded = ids_df.select(queries.load_sentencepiece_codec().decode("ids")).collect()
    assert [text for (text,) in decoded] == ["", "", "", " two\nlines 😀"]


def test_rejects_model_with_pieces_crossing_word_boundaries(library):
    # Deliberately corrupt the model by moving one piece's word-boundary marker to its middle.
    corrupt_proto = library.serialized_model_proto().replace(
        "▁would".encode(), "wo▁uld".encode(), 1
    )
    with pytest.raises(SetupError, match="cross"):
        chunks.check_chunkable(SentencePieceProcessor(model_proto=corrupt_proto))
