"""Fact tables of the star schema, with additive measures and lineage but no raw rider keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.functions.columns import alias_columns
from farehouse.functions.keys import surrogate_key
from farehouse.gold.dimensions import date_key
from farehouse.settings import Settings
from farehouse.silver.events import rebalance_by_day
from farehouse.silver.feeds import DURATION_MISMATCH
from farehouse.silver.identity import build_identity_columns
from farehouse.silver.stations import with_station
from farehouse.sources.specs import ORIGIN_KEY


def fact_boarding(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per boarding. Rows with an unmatched station get a null ``station_sk``."""
    return with_station(events, stations, "station_id", station_sk="station_sk").select(
        "event_sk",
        "operator_code",
        *alias_columns(date_sk=date_key("event_date"), hour_sk="event_hour"),
        "station_sk",
        "rider_sk",
        "event_kind",
        *alias_columns(boardings="1"),
        "amount",
        *ORIGIN_KEY,
    )


def fact_trip(
    accepted_trips: DataFrame, stations: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per complete rail trip, dated by entry time, with entry-to-exit distance."""
    trips = with_station(
        accepted_trips,
        stations,
        "station_id",
        entry_station_sk="station_sk",
        entry_km="km",
    )
    trips = with_station(
        trips, stations, "exit_station_id", exit_station_sk="station_sk", exit_km="km"
    )
    return trips.select(
        surrogate_key("operator_code", *ORIGIN_KEY).alias("event_sk"),
        "operator_code",
        *alias_columns(date_sk=date_key("ts_local"), hour_sk="hour(ts_local)"),
        "entry_station_sk",
        "exit_station_sk",
        *alias_columns(
            rider_sk=build_identity_columns(trips.sparkSession, settings)["rider_sk"],
            trips="1",
        ),
        "duration_s",
        "amount",
        *alias_columns(
            distance_km="abs(exit_km - entry_km)",
            duration_mismatch=f"({DURATION_MISMATCH.condition}) IS TRUE",
        ),
        *ORIGIN_KEY,
    )


def fact_trip_by_day(
    accepted_trips: DataFrame, stations: DataFrame, settings: Settings
) -> DataFrame:
    """Build ``fact_trip``, rebalanced for writing to a table partitioned by day."""
    return fact_trip(rebalance_by_day(accepted_trips), stations, settings)
