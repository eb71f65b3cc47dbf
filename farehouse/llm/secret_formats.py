"""Infer credential formats from labelled examples and score tokens against them."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, length, substring

from farehouse.llm.automata import Automaton, learn_automaton
from farehouse.llm.batches import ragged_from_binary, map_slices, sliced
from farehouse.llm.frames import sanitize_text
from farehouse.storage.scratch import materialize, delete_materialized

# Alphabets used by credential generators, smallest first, keyed by a non-ASCII placeholder symbol.
_ALPHABETS = {
    "⓪": frozenset(digits),
    "ⓧ": frozenset(digits + "abcdef"),
    "Ⓧ": frozenset(digits + "ABCDEF"),
    "ⓐ": frozenset(ascii_lowercase),
    "Ⓐ": frozenset(ascii_uppercase),
    "ⓝ": frozenset(digits + ascii_lowercase),
    "Ⓝ": frozenset(digits + ascii_uppercase),
    "Ⓛ": frozenset(ascii_letters),
    "Ⓜ": frozenset(digits + ascii_letters),
}
_WIDEST_ALPHABET = "Ⓜ"
_ALPHANUMERIC_RUN_PATTERN = re.compile("[0-9A-Za-z]+")
_PREFIX_LENGTH = 4
# Minimum count and fraction of examples that must share a prefix for it to be part of a format.
_PREFIX_EXAMPLES, _PREFIX_SHARE = 3, 0.005
# Beyond this length, a run's shape gains one symbol each time the excess length doubles.
_MAX_EXPANDED_RUN_LENGTH = 512
# Documented shapes of common tokens, each weighted as _PUBLISHED_EXAMPLE_COUNT labelled examples.
_PUBLISHED_SHAPES = {
    "aws": [prefix + symbol * 16 for prefix in ("AKIA", "ASIA") for symbol in "ⒶⓃ"],
    "github": [
        f"gh{token_type}_{symbol * 36}" for token_type in "oprsu" for symbol in "ⓁⓂ"
    ],
    "npm": [f"npm_{symbol * 36}" for symbol in "ⓁⓂ"],
}
_PUBLISHED_EXAMPLE_COUNT = 100
# Smoothing weight: after a byte seen fewer times than this, the unigram distribution dominates.
# This keeps the background model from learning a few secrets as ordinary text.
_BACKOFF_BYTES = 1024


def extract_token_shape(
    token: str,
    prefixes: Collection[str],
    alphabets: Collection[str] = tuple(_ALPHABETS),
) -> tuple[str, float]:
    """Return a token's shape and the number of bits needed to encode the token given that shape.

    A known prefix and all punctuation are kept as literals. Every other character is replaced by
    the symbol of the smallest alphabet that covers its alphanumeric run. For very long runs, the
    shape records only the magnitude of the length, and the bit count covers the exact length.
    """
    bits = 0.0

    def generalise_run(run: re.Match) -> str:
        nonlocal bits
        symbol = next(name for name in alphabets if _ALPHABETS[name].issuperset(run[0]))
        bits += len(run[0]) * math.log2(len(_ALPHABETS[symbol]))
        expanded_length = min(len(run[0]), _MAX_EXPANDED_RUN_LENGTH)
        excess_bit_length = (len(run[0]) - expanded_length).bit_length()
        bits += max(excess_bit_length - 1, 0)
        return symbol * (expanded_length + excess_bit_length)

    prefix_length = _PREFIX_LENGTH if token[:_PREFIX_LENGTH] in prefixes else 0
    return (
        token[:prefix_length]
        + _ALPHANUMERIC_RUN_PATTERN.sub(generalise_run, token[prefix_length:]),
        bits,
    )


@dataclass(frozen=True)
class SecretFormats:
    """A shape automaton for each credential kind, plus a background model of ordinary text.

    Attributes:
        background: the log2 probability of each byte given the previous byte, fitted on the corpus.
    """

    automata: dict[str, Automaton]
    prefixes: frozenset[str]
    background: np.ndarray

    def best(self, token: str) -> tuple[str | None, float]:
        """Return the most likely format and its log2 likelihood ratio against the background model.

        A random run can fit a smaller alphabet by chance, so a token that matches no format is
        retried with the widest alphabet for all of its runs.
        """
        kind, bits = self._best_in(token, _ALPHABETS)
        return (
            self._best_in(token, [_WIDEST_ALPHABET]) if kind is None else (kind, bits)
        )

    def _best_in(
        self, token: str, alphabets: Collection[str]
    ) -> tuple[str | None, float]:
        shape, bits = extract_token_shape(token, self.prefixes, alphabets)
        candidates = [
            (automaton.log2_probability(shape), kind)
            for kind, automaton in self.automata.items()
            if shape[:1] in automaton.states[0]
        ]
        log_prob, kind = max(candidates, default=(-math.inf, None))
        if log_prob == -math.inf:
            return None, log_prob
        data = np.frombuffer(f" {token} ".encode(), np.uint8)
        return kind, log_prob - bits - float(self.background[data[:-1], data[1:]].sum())


def learn_formats(
    credentials_df: DataFrame,
    docs_df: DataFrame,
    text_col: str = "text",
    significance: float = 0.05,
) -> SecretFormats:
    """Learn formats from labelled ``(kind, value)`` rows and a background model from all of ``docs_df``.

    Spark aggregates the distinct credentials into counts per shape. The automata are fitted on
    every shape, however rare or long, so the distinct shapes must fit in driver memory. Rows with
    a null are ignored. A few published formats are always included, even with no examples.
    """
    examples_df = materialize(
        credentials_df.select("kind", "value")
        .dropna()
        .where(length("value") > 0)
        .distinct()
    )
    by_prefix = examples_df.groupBy(
        substring("value", 1, _PREFIX_LENGTH).alias("prefix")
    )
    min_count = max(_PREFIX_EXAMPLES, _PREFIX_SHARE * examples_df.count())
    common_prefixes_df = by_prefix.agg(count_distinct("value").alias("n")).where(
        col("n") >= min_count
    )
    published_prefixes = {
        shape[:_PREFIX_LENGTH]
        for shapes in _PUBLISHED_SHAPES.values()
        for shape in shapes
    }
    prefixes = (
        frozenset(row["prefix"] for row in common_prefixes_df.collect())
        | published_prefixes
    )

    def extract_shapes(batch: pa.RecordBatch) -> list:
        return [
            [
                extract_token_shape(value, prefixes)[0]
                for value in batch["value"].to_pylist()
            ]
        ]

    shapes_df = map_slices(
        examples_df, extract_shapes, "shape string", keep=["kind"], sized_by="value"
    )
    samples = defaultdict(list)
    for kind, shapes in _PUBLISHED_SHAPES.items():
        samples[kind] += [(shape, _PUBLISHED_EXAMPLE_COUNT) for shape in shapes]
    for kind, shape, count in (
        shapes_df.groupBy("kind", "shape").count().toLocalIterator()
    ):
        samples[kind].append((shape, count))
    delete_materialized(examples_df)
    automata = {
        kind: learn_automaton(sample, significance) for kind, sample in samples.items()
    }
    return SecretFormats(automata, prefixes, _fit_byte_bigram_model(docs_df, text_col))


def _fit_byte_bigram_model(docs_df: DataFrame, text_col: str) -> np.ndarray:
    def count_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in sliced(batches, "text"):
            data, offsets = ragged_from_binary(batch["text"])
            prev_bytes = np.empty(len(data) + 1, np.uint16)
            prev_bytes[1:] = data
            prev_bytes[offsets] = ord(" ")
            counts += np.bincount(prev_bytes[:-1] << 8 | data, minlength=len(counts))
        observed_bigrams = np.flatnonzero(counts)
        yield pa.record_batch({"pair": observed_bigrams, "n": counts[observed_bigrams]})

    texts_df = docs_df.select(sanitize_text(text_col).alias("text"))
    totals_df = (
        texts_df.mapInArrow(count_bigrams, "pair long, n long").groupBy("pair").sum("n")
    )
    counts = np.zeros((256, 256))
    for bigram, count in totals_df.collect():
        counts.flat[bigram] = count
    unigram_counts = counts.sum(axis=0) + 0.5
    counts += _BACKOFF_BYTES * unigram_counts / unigram_counts.sum()
    return np.log2(counts / counts.sum(axis=1, keepdims=True))
