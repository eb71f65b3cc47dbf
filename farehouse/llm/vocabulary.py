"""Corpus word counts and selection of a vocabulary small enough to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from farehouse.llm.batches import sliced
from farehouse.llm.words import TokenizedBatch
from farehouse.storage.scratch import materialize

MAX_BROADCAST_WORD_BYTES = 64
_PARTIAL_AGG_BYTES = 32 << 20


def count_words(
    texts: DataFrame, tokenize: Callable[[pa.Array], TokenizedBatch], least: int = 1
) -> DataFrame:
    """Count the words in the ``text`` column and return materialized ``(word, n)`` rows.

    Tasks pre-aggregate about 32 MB of text at a time before the shuffle. Each partial aggregate
    drops words it saw fewer than ``least`` times, so only the default gives exact counts.
    """

    def merge_counts(buffer: list[tuple[pa.Array, np.ndarray]]) -> pa.RecordBatch:
        vocabularies, counts = zip(*buffer)
        words = pa.concat_arrays(vocabularies).dictionary_encode()
        totals = np.bincount(words.indices.to_numpy(), np.concatenate(counts)).astype(
            np.int64
        )
        return pa.record_batch({"word": words.dictionary, "n": totals}).filter(
            totals >= least
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, input_bytes = [], 0
        for batch in sliced(batches, "text"):
            if input_bytes >= _PARTIAL_AGG_BYTES:
                yield merge_counts(buffer)
                buffer, input_bytes = [], 0
            tokenized = tokenize(batch["text"])
            buffer.append((tokenized.vocabulary, tokenized.counts()))
            input_bytes += batch.nbytes
        if buffer:
            yield merge_counts(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, n long"
    )
    return materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def get_most_frequent_words(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return at most ``max_rows`` of the most frequent words of up to 64 bytes.

    ``counts`` holds materialized ``(word, n)`` rows. The cutoff comes from a histogram of the
    counts, which avoids sorting the vocabulary and has fewer than sqrt(2 * total tokens) entries.
    """
    short_words = counts.where(octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    histogram = sorted(short_words.groupBy("n").count().collect(), reverse=True)
    ranks = accumulate(n_words for _, n_words in histogram)
    cutoff = next((n for (n, _), rank in zip(histogram, ranks) if rank > max_rows), 0)
    return short_words.where(col("n") > cutoff)
