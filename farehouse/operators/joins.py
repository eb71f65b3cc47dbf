"""Skew-safe lookup joins for large DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from farehouse.storage import files

BROADCAST_BYTES = 8 << 20
_MAX_FILES_TO_MEASURE = 64


def _skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join inputs of any size, staying parallel even if ``rows`` has a hot key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. Packing the join keys into a struct forces that shuffle, even for a table already
    partitioned by an aggregate.
    """
    join_key = struct(*keys)
    right_df = table.dropna(subset=list(keys)).withColumn("_key", join_key).drop(*keys)
    return rows.withColumn("_key", join_key).join(right_df, "_key", how).drop("_key")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in ``keys``, joining on all of its columns."""
    return _skew_safe_join(rows, keys.distinct(), keys.columns, "left_semi")


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup table that has one row per key. Unmatched rows get nulls."""
    return _skew_safe_join(rows, table, keys, "left")


def is_broadcastable(table: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether ``lookup_dimension`` would broadcast this table, avoiding a shuffle."""
    paths = table.inputFiles()
    if not 0 < len(paths) <= _MAX_FILES_TO_MEASURE:
        return False
    return (
        sum(files.get_file_size(table.sparkSession, path) for path in paths)
        <= broadcast_bytes
    )


def lookup_dimension(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left join like ``lookup``, for a table that has no more rows than its source files.

    The planner overestimates the size of such a table and would shuffle ``rows`` for the join, so
    the table is broadcast explicitly if its source files are small.
    """
    if is_broadcastable(table, broadcast_bytes):
        return rows.join(broadcast(table), list(keys), "left")
    return lookup(rows, table, keys)
