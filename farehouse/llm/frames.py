"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from farehouse.functions.columns import total
from farehouse.operators.frames import get_unique_column_name
from farehouse.operators.sieve import split_by_bloom_filter
from farehouse.storage.scratch import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
BROADCAST_BYTES = 32 << 20
_FIXED_BYTES_PER_ROW = 64


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe join that tolerates any amount of key skew in ``rows``.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no later step relies on their partitioning. A struct join key ensures both.
    """
    join_key = struct(*[col(key).alias(f"key_{i}") for i, key in enumerate(keys)])
    key_col = get_unique_column_name(rows, "packed_key")
    keyed_df = lookup_df.withColumn(key_col, join_key).drop(*keys)
    return rows.join(keyed_df, join_key == col(key_col), how).drop(key_col)


def join_auto_broadcast(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run ``join_skewed`` with a narrow, materialized lookup table, broadcasting it if small."""
    return join_skewed(
        rows,
        broadcast(lookup_df) if _is_broadcastable(lookup_df) else lookup_df,
        keys,
        how,
    )


def join_bloom_filtered(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, semi or anti join for large or wide inputs with few matching rows.

    A small lookup table is broadcast, as in ``join_auto_broadcast``. Otherwise, only the rows that
    pass its Bloom filter are shuffled.
    """
    if _is_broadcastable(lookup_df):
        return join_skewed(rows, broadcast(lookup_df), keys, how)
    candidate_df, unmatched_df = split_by_bloom_filter(rows, lookup_df.select(*keys))
    joined_df = join_skewed(candidate_df, lookup_df, keys, how)
    return joined_df.union(unmatched_df) if how == "left_anti" else joined_df


def _is_broadcastable(df: DataFrame) -> bool:
    string_sizes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    return (
        df.agg(total(sum(string_sizes, lit(_FIXED_BYTES_PER_ROW)))).first()[0]
        <= BROADCAST_BYTES
    )


def sample_examples(targets: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` ids by hash from materialized ``(id, target)`` rows.

    Prefilters to a hash range of about twice that many rows, so no task has to rank the full input.
    """
    fraction = 2 * max_rows / max(targets.count(), 1)
    candidate_df = targets.where(xxhash64("id") / 2.0**64 + 0.5 <= fraction)
    deduplicated_df = candidate_df.groupBy("id").agg(F.max("target").alias("target"))
    return deduplicated_df.orderBy(xxhash64("id"), "id").limit(max_rows)


def get_consistent_targets(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return ``(id, target)`` for each id whose labels are all 0 or all 1, ignoring null labels."""
    label = col(label_col).cast("double")
    return materialize(
        labels.where(col(id_col).isNotNull() & label.isin(0.0, 1.0))
        .groupBy(col(id_col).alias("id"))
        .agg(avg(label).alias("target"))
        .where(col("target").isin(0.0, 1.0))
    )


def with_texts(
    examples: DataFrame, docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Add ``text`` to rows from ``sample_examples``, whose limit makes them safe to broadcast."""
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    return texts.join(broadcast(examples), "id").withColumn(
        "text", sanitize_text("text")
    )
