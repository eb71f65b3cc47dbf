"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from farehouse.llm.batches import RaggedArray, ragged_from_binary, lengths_to_offsets
from farehouse.llm.frames import WHITESPACE


class TokenizedBatch(NamedTuple):
    """A batch's vocabulary of distinct words, and each text encoded as vocabulary indices."""

    vocabulary: pa.StringArray
    texts: RaggedArray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across batches."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each vocabulary word."""
        return np.bincount(self.texts.values, minlength=len(self.vocabulary))

    def places_in(self, unique_words: pa.StringArray) -> np.ndarray:
        """Return each vocabulary word's index in a duplicate-free list, or -1 if it is missing."""
        vocab_indices = (
            pc.index_in(unique_words, self.vocabulary).fill_null(-1).to_numpy()
        )
        indices = np.full(len(self.vocabulary), -1, np.int32)
        indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(vocab_indices >= 0)
        return indices


def build_byte_lookup(chars: str | bytes) -> bytes:
    """Build a lookup table for ``match_bytes`` from the given bytes or ASCII characters."""
    chars = chars.encode("ascii") if isinstance(chars, str) else chars
    return bytes(value in chars for value in range(256))


def match_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in a ``build_byte_lookup`` table."""
    return np.frombuffer(bytearray(data).translate(table), bool)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of true values, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def index_words(tokens: RaggedArray, offsets: np.ndarray) -> TokenizedBatch:
    """Dictionary-encode UTF-8 ``tokens``; ``offsets`` delimits the tokens of each text."""
    encoded = tokens.to_binary().dictionary_encode()
    return TokenizedBatch(
        encoded.dictionary.cast(pa.string()),
        RaggedArray(encoded.indices.to_numpy(), offsets),
    )


def _tokenize_by_mask(texts: RaggedArray, mask: np.ndarray) -> TokenizedBatch:
    starts, ends = find_runs(mask, texts.offsets)
    tokens = RaggedArray(texts.values[mask], lengths_to_offsets(ends - starts))
    return index_words(tokens, np.searchsorted(starts, texts.offsets))


def split_at_whitespace(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts on ASCII whitespace."""
    utf8 = ragged_from_binary(texts)
    return _tokenize_by_mask(
        utf8, ~match_bytes(utf8.values, build_byte_lookup(WHITESPACE))
    )


def split_at_punctuation(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts on whitespace, symbols and punctuation, including typographic variants."""
    utf8 = ragged_from_binary(texts)
    data = utf8.values
    mask = match_bytes(
        data, bytes(value > 127 or chr(value).isalnum() for value in range(256))
    )
    # U+0080 to U+00BF start with the byte C2, and U+2000 to U+203F with E2 80.
    latin_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    mask[
        np.concatenate(
            [
                latin_starts,
                latin_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return _tokenize_by_mask(utf8, mask)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with good avalanche behavior."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
