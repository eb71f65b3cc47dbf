"""Union the four operators' accepted rows into one boardings table without raw rider keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from farehouse.functions.columns import alias_columns
from farehouse.functions.keys import surrogate_key
from farehouse.operators.frames import union_all
from farehouse.settings import Settings
from farehouse.silver.identity import build_identity_columns
from farehouse.silver.stations import with_zone
from farehouse.sources.specs import ORIGIN_KEY


def is_transfer() -> Column:
    """Return the transfer flag. Only BRT records transfers.

    A BRT read with a null ``kind`` yields null, so it counts as neither a transfer nor a trip.
    """
    return expr("IF(operator_code = 'TM', upper(kind) = 'TRANSBORDO', false)")


def rebalance_by_day(df: DataFrame) -> DataFrame:
    """Repartition rows by day, splitting skewed days across multiple tasks.

    Call this before adding keys and pseudonyms: hashes do not compress and dominate the row size.
    """
    dated_df = df.withColumn("_day", col("ts_local").cast("date"))
    return dated_df.hint("rebalance", "_day").drop("_day")


def boardings(
    accepted: Mapping[str, DataFrame], settings: Settings, by_day: bool = False
) -> DataFrame:
    """Return one boarding per accepted row. A rail trip counts as a boarding at its entry."""
    input_columns = (
        "operator_code",
        "rider_key",
        "ts_local",
        "station_id",
        "kind",
        "amount",
        *ORIGIN_KEY,
    )
    df = union_all(
        feed.select(*[name for name in input_columns if name in feed.columns])
        for feed in accepted.values()
    )
    if by_day:
        df = rebalance_by_day(df)
    identity = build_identity_columns(df.sparkSession, settings)
    return df.select(
        surrogate_key("operator_code", *ORIGIN_KEY).alias("event_sk"),
        "operator_code",
        *alias_columns(rider_sk=identity["rider_sk"], person_id=identity["person_id"]),
        "ts_local",
        *alias_columns(event_date="date(ts_local)", event_hour="hour(ts_local)"),
        "station_id",
        "amount",
        *alias_columns(
            is_transfer=is_transfer(),
            event_kind="IF(operator_code = 'MR', 'ENTRADA', kind)",
        ),
        *ORIGIN_KEY,
    )


def unified_events(all_boardings: DataFrame, stations: DataFrame) -> DataFrame:
    """Enrich each boarding with its station's zone."""
    columns = all_boardings.columns
    columns.insert(columns.index("station_id") + 1, "zone_id")
    return with_zone(all_boardings, stations, "station_id", "zone_id").select(*columns)
