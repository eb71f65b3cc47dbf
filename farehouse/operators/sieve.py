"""Bloom filters built from DataFrame operations, to prune non-matching rows before a shuffle.

Use them when joining a large or wide table to a key set that is too large to broadcast. A filter
needs a few bits per key where the key set needs dozens of bytes, and its size is bounded.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitmap_construct_agg,
    bitwise_not,
    broadcast,
    call_function,
    col,
    conv,
    explode,
    expr,
    get,
    getbit,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from farehouse.operators.frames import get_unique_column_name
from farehouse.storage.scratch import materialize

# Spark's bitmaps hold 2**15 bits. Each key sets several bits in one such block, all from one hash.
_PLACE_BITS, _BLOCK_BYTES, _PROBES = 15, 4096, 3
_BYTES_PER_KEY = 4
# Beyond this load, the false positive rate would be about 50% or more.
_MAX_KEYS_PER_BYTE = 4
# In the filter used by ``might_contain``, each hash sets several bits in one 64-bit word.
_WORD_PLACE_BITS = 6
_WORD_BYTES = 8
_WORD_PROBES = 4
_WORDS_PER_RUN = 4096


class BloomSplit(NamedTuple):
    """Input rows split into possible matches (``likely``) and definite non-matches (``unlisted``)."""

    likely: DataFrame
    unlisted: DataFrame


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, most_bytes: int = 32 << 20
) -> BloomSplit:
    """Split ``df``, without shuffling it, by whether each row might match a row of ``keys``.

    ``keys`` should be materialized and hold only the key columns. Nulls compare equal. An exact join
    must follow: by default the false positive rate is about 0.1% with 8 million keys and 2% with 30
    million. Above roughly 130 million keys no filter is built, and all rows go to ``likely``.
    """
    if df.select(keys.columns).dtypes != keys.dtypes:
        raise ValueError(
            "the keys must have the same types on both sides, or their hashes differ"
        )
    n_keys = keys.count()
    if n_keys > most_bytes * _MAX_KEYS_PER_BYTE:
        return BloomSplit(df, df.limit(0))
    n_blocks = max(min(n_keys * _BYTES_PER_KEY, most_bytes) // _BLOCK_BYTES, 1)
    block_col, bitmap_col, match_col = (
        get_unique_column_name(df, name) for name in ("block", "bitmap", "passed")
    )
    bitmaps = _build_bitmaps(keys, n_blocks).toDF(block_col, bitmap_col)

    key_hash = xxhash64(*keys.columns)
    probed = df.join(
        broadcast(bitmaps), _block_index(key_hash, n_blocks) == col(block_col), "left"
    )
    might_match = least(
        *(_get_bit(col(bitmap_col), position) for position in _bit_positions(key_hash))
    ).eqNullSafe(1)
    # Emit the keys from a generator so the optimizer cannot push a later semi join below the filter.
    candidates = probed.withColumn(
        match_col, explode(when(might_match, array(struct(*keys.columns))))
    )
    candidates = candidates.withColumns(
        {key: col(match_col)[key] for key in keys.columns}
    )
    return BloomSplit(
        candidates.drop(block_col, bitmap_col, match_col),
        probed.where(~might_match).drop(block_col, bitmap_col),
    )


def might_contain(
    key_hash: Column, hashes: DataFrame, most_bytes: int = 16 << 20
) -> Column:
    """Return whether a 64-bit hash might be in the ``hash`` column of the materialized ``hashes``.

    The Bloom filter is a scalar of bounded size, so the predicate needs no join. False positives are
    rare but increase beyond one hash per byte. ``key_hash`` is evaluated several times.
    """
    n_words = max(min(hashes.count() * _BYTES_PER_KEY, most_bytes) // _WORD_BYTES, 1)
    word_masks = hashes.select(*_word_and_bits(col("hash"), n_words))
    zero_words = hashes.sparkSession.range(n_words).selectExpr("id", "0L")
    words = (
        word_masks.union(zero_words)
        .toDF("word", "bits")
        .withColumn("run", expr(f"word DIV {_WORDS_PER_RUN}"))
        .repartition("run")
        .groupBy("run", "word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("run")
        .agg(expr("sort_array(collect_list(struct(word, bits))).bits AS words"))
        .agg(
            expr("flatten(sort_array(collect_list(struct(run, words))).words) AS words")
        )
    )
    word_index, mask = _word_and_bits(key_hash, n_words)
    return (
        bitwise_not(get(materialize(words).scalar(), word_index))
        .bitwiseAND(mask)
        .eqNullSafe(0)
    )


def _word_and_bits(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    word_index = shiftrightunsigned(key_hash, _WORD_PROBES * _WORD_PLACE_BITS) % n_words
    mask = lit(0).cast("bigint")
    one = lit(1).cast("bigint")
    for probe in range(_WORD_PROBES):
        position = (
            shiftright(key_hash, probe * _WORD_PLACE_BITS).bitwiseAND(63).cast("int")
        )
        mask = mask.bitwiseOR(call_function("shiftleft", one, position))
    return word_index.cast("int"), mask


def _build_bitmaps(keys: DataFrame, n_blocks: int) -> DataFrame:
    """Build one bitmap per block, shuffling hashes to avoid a full set of partial bitmaps per task."""
    hashes = keys.select(xxhash64(*keys.columns).alias("hash")).distinct()
    key_hash = col("hash")
    return materialize(
        hashes.withColumn("block", _block_index(key_hash, n_blocks))
        .repartition("block")
        .withColumn("place", explode(array(*_bit_positions(key_hash))))
        .groupBy("block")
        .agg(bitmap_construct_agg("place").alias("bitmap"))
    )


def _block_index(key_hash: Column, n_blocks: int) -> Column:
    return shiftrightunsigned(key_hash, _PROBES * _PLACE_BITS) % n_blocks


def _bit_positions(key_hash: Column) -> list[Column]:
    mask = (1 << _PLACE_BITS) - 1
    return [
        shiftright(key_hash, probe * _PLACE_BITS).bitwiseAND(mask)
        for probe in range(_PROBES)
    ]


def _get_bit(bitmap: Column, position: Column) -> Column:
    byte = substring(bitmap, shiftright(position, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int"))
