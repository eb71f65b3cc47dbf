"""Top-N ranking and latest-snapshot selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from farehouse.operators.joins import lookup_dimension


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``place``.

    Spark applies a rank limit in every task before the shuffle, so groups may be of any size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(col("place") <= n)


def get_latest_snapshot(
    df: DataFrame, keys: Sequence[str], load_time_col: str
) -> DataFrame:
    """Return all rows with the latest load time for each key."""
    max_load_times = df.groupBy(*keys).agg(F.max(load_time_col).alias("_newest"))
    joined = lookup_dimension(df, max_load_times, keys)
    return joined.where(col(load_time_col) == col("_newest")).drop("_newest")
