"""Split texts at boundaries no SentencePiece token can cross, and tokenize each chunk separately."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from farehouse.errors import SetupError
from farehouse.llm.batches import RaggedArray, ragged_from_binary, lengths_to_offsets
from farehouse.llm.words import TokenizedBatch, index_words

_WORD_START_MARKER = "▁"
_CROSS_BOUNDARY_PATTERN = re.compile(f"[^{_WORD_START_MARKER}]{_WORD_START_MARKER}|\n")
# Any normalization beyond replacing spaces with markers would change this text.
_NORMALIZATION_TEST_TEXT = "  Ａ ﬁ\tÉ é\x01\n "


def check_chunkable(processor: SentencePieceProcessor) -> None:
    """Raise ``SetupError`` if tokenizing by chunk would differ from tokenizing the whole text."""
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if any(map(_CROSS_BOUNDARY_PATTERN.search, pieces)):
        raise SetupError(
            "the model has pieces that cross whitespace markers or line breaks"
        )
    if "<0x0A>" not in pieces:
        raise SetupError("the model has no byte fallback")
    if processor.normalize(
        _NORMALIZATION_TEST_TEXT
    ) != f" {_NORMALIZATION_TEST_TEXT}".replace(" ", _WORD_START_MARKER):
        raise SetupError(
            "the model must add a leading marker and not normalise texts otherwise"
        )


def get_id_dtype(processor: SentencePieceProcessor) -> type:
    """Return ``uint16`` if it can hold all of the model's token IDs, otherwise ``uint32``."""
    return np.uint16 if processor.get_piece_size() <= 1 << 16 else np.uint32


def split_into_chunks(texts: pa.Array) -> TokenizedBatch:
    """Prepend a space to each text, then split before every run of spaces and every newline.

    To match the model, literal word-start markers are treated as spaces and empty texts get no
    leading space.
    """
    if pc.any(pc.match_substring_regex(texts, _WORD_START_MARKER)).as_py():
        texts = pc.replace_substring(texts, _WORD_START_MARKER, " ")
    utf8 = ragged_from_binary(texts)
    has_text = utf8.lengths > 0
    data = np.insert(utf8.values, utf8.offsets[:-1][has_text], ord(" "))
    offsets = utf8.offsets + lengths_to_offsets(has_text)
    is_space = data == ord(" ")
    is_boundary = np.append(data == ord("\n"), True)
    is_boundary[1:-1] |= is_space[1:] > is_space[:-1]
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return index_words(
        RaggedArray(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)
    )


def encode_chunks(
    processor: SentencePieceProcessor, chunks: pa.Array
) -> pa.BinaryArray:
    """Encode each chunk as packed token IDs.

    A newline is prepended to isolate the word-start marker that the model adds to every input. The
    two IDs for that marker and the newline are then dropped.
    """
    token_ids = processor.encode(
        [f"\n{chunk}" for chunk in chunks.to_pylist()], num_threads=1
    )
    lengths = np.fromiter(map(len, token_ids), np.int64, len(token_ids))
    values = np.fromiter(chain.from_iterable(token_ids), get_id_dtype(processor))
    prefixed = RaggedArray(values, lengths_to_offsets(lengths))
    return prefixed.where(prefixed.positions() >= 2).to_binary()


def to_varints(numbers: RaggedArray) -> pa.BinaryArray:
    """Encode integers below 2**21 as varints.

    Each byte holds seven bits, least significant first. The high bit marks a value's last byte.
    """
    values = numbers.values
    byte_widths = 1 + (values >= 1 << 7).astype(np.int8) + (values >= 1 << 14)
    byte_offsets = lengths_to_offsets(byte_widths)
    data = np.zeros(byte_offsets[-1] + 2, np.uint8)
    for byte_index in (2, 1, 0):
        data[byte_offsets[:-1] + byte_index] = values >> 7 * byte_index & 0x7F
    data[byte_offsets[1:] - 1] |= 0x80
    return RaggedArray(data[:-2], byte_offsets[numbers.offsets]).to_binary()


def from_varints(encoded: pa.Array) -> RaggedArray:
    """Decode varints written by ``to_varints``."""
    data, offsets = ragged_from_binary(encoded)
    end_indices = np.flatnonzero(data >= 0x80)
    byte_widths = np.diff(end_indices, prepend=-1)
    values = (data[end_indices] & 0x7F).astype(np.int32)
    for bytes_read in (1, 2):
        incomplete = np.flatnonzero(byte_widths > bytes_read)
        values[incomplete] = (
            values[incomplete] << 7 | data[end_indices[incomplete] - bytes_read]
        )
    return RaggedArray(values, np.searchsorted(end_indices, offsets))
