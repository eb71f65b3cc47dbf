"""Queries for the star schema, dashboard aggregates and rider features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.features import churn, riders, segments
from farehouse.gold import aggregates, dimensions, facts, transfers
from farehouse.governance import integrity
from farehouse.operators.duplicates import require_primary_key
from farehouse.operators.joins import is_broadcastable
from farehouse.plans.incremental import DemandStore, write_backfill
from farehouse.queries.common import (
    create_temp_warehouse,
    stored,
    materialize_boardings,
    create_views,
)
from farehouse.sources.specs import EVENT_FEEDS
from farehouse.storage.scratch import materialize, create_scratch_dir

BACKFILL_CUTOFFS = (date(2025, 3, 31), date(2025, 4, 30), date(2025, 5, 31))


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations in each operator's latest catalog, with conformed zones."""
    return create_views(spark, data_dir)["dim_station"]


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the first boarding date to the last."""
    views = create_views(spark, data_dir)
    return dimensions.dim_date(views["boardings"], views["holidays"])


def dim_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 24-row hour dimension with boarding volumes and a peak-hour flag."""
    return dimensions.dim_hour(create_views(spark, data_dir)["boardings"])


def fact_boarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the boarding fact table and validate its primary key."""
    views = create_views(spark, data_dir)
    can_broadcast = is_broadcastable(views["stations"])
    boardings = views["boardings_by_day" if can_broadcast else "boardings"]
    fact_df = facts.fact_boarding(boardings, views["stations"])
    table = create_temp_warehouse(spark).table("fact_boarding")
    return require_primary_key(
        table.replace(fact_df, rebalance=not can_broadcast), "event_sk"
    )


def fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table of completed rail trips and validate its primary key."""
    fact_df = create_views(spark, data_dir)["fact_trip"]
    return require_primary_key(stored(spark, "fact_trip", fact_df), "event_sk")


def demand_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate boardings and revenue by date, hour, operator, zone and transfer flag."""
    return create_views(spark, data_dir)["demand_by_zone_hour"]


def late_arrival_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the demand aggregate by load month and return the days each load changed."""
    views = create_views(spark, data_dir)
    stations = materialize(views["stations"])
    store = DemandStore(
        spark, create_scratch_dir(spark, "demand"), stations, views.settings
    )
    store.merge_by_month({feed.name: views[feed.name] for feed in EVENT_FEEDS})
    return store.restatements()


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations and boardings per zone and operator, including zones without service."""
    return create_views(spark, data_dir)["zone_coverage"]


def mode_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persons and boardings by the set of operators used."""
    return aggregates.mode_combinations(create_views(spark, data_dir)["boardings"])


def inferred_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inferred transfers by operator pair and hour."""
    boardings = materialize_boardings(spark, data_dir, *transfers.TIMELINE_COLUMNS)
    return transfers.inferred_transfers(boardings)


def linked_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link boardings into end-to-end journeys using inferred transfers."""
    events = materialize_boardings(
        spark, data_dir, *transfers.TIMELINE_COLUMNS, "zone_id", "amount"
    )
    return transfers.build_linked_journeys(events)


def rail_case_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by non-rail demand, flagging those with rail and those in the rail study."""
    return create_views(spark, data_dir)["rail_case_zones"]


def rail_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix of rail trips by zone."""
    return create_views(spark, data_dir)["rail_od_matrix"]


def rider_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate each person's travel features as of the last day with data."""
    events = materialize_boardings(spark, data_dir, *riders.BOARDING_COLUMNS, "zone_id")
    features = stored(spark, "rider_features", riders.rider_features(events))
    tables = {"unified_events": events, "rider_features": features}
    integrity.enforce_checks(
        spark, tables, [integrity.feature_grain, integrity.feature_ranges]
    )
    return features


def rider_features_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time rider features for each date in ``BACKFILL_CUTOFFS``."""
    events = materialize_boardings(spark, data_dir, *riders.BOARDING_COLUMNS, "zone_id")
    return write_backfill(
        events, create_scratch_dir(spark, "features"), BACKFILL_CUTOFFS
    )


def rider_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a churn model, then return each active rider's score and actual outcome."""
    boardings = materialize_boardings(spark, data_dir, *riders.BOARDING_COLUMNS)
    return churn.train_and_score(
        boardings, f"{create_scratch_dir(spark, 'churn')}/model"
    )


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person to one of five segments based on travel behaviour."""
    boardings = materialize_boardings(spark, data_dir, *riders.BOARDING_COLUMNS)
    return segments.segment_riders(riders.rider_features(boardings))
