"""Partitioning for the records that streaming jobs retain to handle arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64

from farehouse.functions.columns import Expression, to_column

# Part of the storage layout: changing it would prevent jobs from finding existing records.
_NUM_BUCKETS = 4


def shelf(event_date: Expression) -> Column:
    """Build a partition key from the event date and a hash bucket of ``rider_key``."""
    bucket = pmod(xxhash64("rider_key"), lit(_NUM_BUCKETS))
    return concat_ws("_", to_column(event_date), bucket).alias("shelf")


def distinct_values(df: DataFrame, column: Expression) -> list:
    """Collect a column's distinct values, such as the partitions affected by a batch."""
    return [value for (value,) in df.select(column).distinct().collect()]
