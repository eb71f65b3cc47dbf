"""Duplicate detection and deduplication. All comparisons treat nulls as equal."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from farehouse.operators.frames import (
    require_empty,
    get_unique_column_name,
    with_computed_columns,
)
from farehouse.operators.ordered import BoundarySample, OrderedGroups, row_number
from farehouse.operators.sieve import BloomSplit, might_contain
from farehouse.storage.scratch import materialize, delete_materialized

# Session config: tables with at most this many rows skip the prefilter and are shuffled in full.
MIN_PREFILTER_ROWS_SETTING = "spark.farehouse.minRowsToSiftRepeats"
_MIN_PREFILTER_ROWS = 20_000


@dataclass(frozen=True)
class DuplicateHashes:
    """Key hashes shared by more than one row.

    Attributes:
        rows: materialized ``(hash, copies)`` rows, or None if the input is too small to prefilter.
    """

    rows: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], row_count: int) -> DuplicateHashes:
        """Find duplicate key hashes in a single scan of ``df``, which has ``row_count`` rows."""
        threshold = df.sparkSession.conf.get(
            MIN_PREFILTER_ROWS_SETTING, str(_MIN_PREFILTER_ROWS)
        )
        if row_count <= int(threshold):
            return cls(None)
        hashes = df.select(xxhash64(*keys).alias("hash"))
        return cls(materialize(find_duplicate_keys(hashes, ["hash"])))

    def may_exceed(self, threshold: float) -> bool:
        """Return whether any key may occur more than ``threshold`` times."""
        return (
            self.rows is None
            or not self.rows.where(col("copies") > int(threshold)).isEmpty()
        )


def prefilter_duplicates(
    df: DataFrame, keys: Sequence[str], hashes: DuplicateHashes | None = None
) -> BloomSplit:
    """Split rows into duplicate candidates (``likely``) and known unique rows (``unlisted``).

    Only hashes are shuffled. The candidates include all rows with a duplicate key plus a few false
    positives, so an exact comparison must follow. ``df`` is scanned eagerly and again by each
    output, so it should be cheap to compute. Passing ``hashes`` skips the first scan; their
    materialized data is deleted, so they cannot be reused.
    """
    duplicate_hashes = (hashes or DuplicateHashes.of(df, keys, df.count())).rows
    if duplicate_hashes is None:
        return BloomSplit(df, df.limit(0))
    key_hash = xxhash64(*keys)
    hash_col = get_unique_column_name(df, "_hash")
    hashed_df = with_computed_columns(df, **{hash_col: key_hash})
    is_candidate = might_contain(col(hash_col), duplicate_hashes)
    delete_materialized(duplicate_hashes)
    return BloomSplit(
        hashed_df.where(is_candidate).drop(hash_col),
        hashed_df.where(~is_candidate).drop(hash_col),
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row for each key, ordered by ``order_by``.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    first_row = F.min(struct(*order_by, *other_cols)).alias("_first")
    # The aggregate sorts by key, which is fastest with all but the first key packed into a struct.
    groups = df.groupBy(keys[0], struct(*keys[1:]).alias("_rest"))
    return groups.agg(first_row).select(keys[0], "_rest.*", "_first.*")


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_col: str,
    sample: BoundarySample | None = None,
) -> DataFrame:
    """Keep every row and add ``flag_col``, which is true if an earlier row has the same key.

    The prefilter already counts rows per key, so the sample is read only if there is a hot key.
    """
    sample = sample or BoundarySample.of(df)
    hashes = DuplicateHashes.of(df, keys, sample.row_count)
    if not hashes.may_exceed(sample.task_rows):
        sample = replace(sample, rows=None)
    candidates_df, unique_df = prefilter_duplicates(df, keys, hashes)
    numbered_df = OrderedGroups(sample, keys, order_by).annotate(
        candidates_df, **{flag_col: row_number()}
    )
    flagged_df = numbered_df.withColumn(flag_col, col(flag_col) > 1)
    return flagged_df.unionByName(unique_df.withColumn(flag_col, lit(False)))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key that occurs more than once, with its row count in ``copies``."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).where("copies > 1")


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of ``key``, with their row counts."""
    candidates_df, unique_df = prefilter_duplicates(df.select(key), [key])
    keys_to_check = candidates_df.union(unique_df.where(col(key).isNull()))
    counts = keys_to_check.groupBy(key).agg(count("*").alias("copies"))
    return counts.where(col(key).isNull() | (col("copies") > 1))


def require_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return ``df`` if ``key`` is unique and non-null; otherwise raise ``DataError``."""
    require_empty(find_primary_key_violations(df, key), f"{key} is null or repeated")
    return df
