"""Planning reports, each computed directly from Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.features.riders import BOARDING_COLUMNS, rider_features
from farehouse.gold import aggregates
from farehouse.gold.transfers import TIMELINE_COLUMNS, inferred_transfers
from farehouse.governance import lineage
from farehouse.operators.frames import union_all
from farehouse.plans.models import ACCEPTED_EVENTS
from farehouse.queries.common import materialize_boardings, create_views
from farehouse.reports import demand, rail, riders, zones
from farehouse.silver.feeds import get_feeds
from farehouse.silver.staging import accepted_rows
from farehouse.storage.scratch import materialize


def operator_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize boardings, trips, revenue, persons and date range per operator."""
    return demand.operator_volume(create_views(spark, data_dir)["unified_events"])


def line_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily boardings, trips and revenue by the line or route recorded on each boarding."""
    views = create_views(spark, data_dir)
    accepted_by_feed = {
        name: accepted_rows(views[name], feed, views.settings, **feed.details)
        for name, feed in get_feeds(views.settings).items()
        if name in ACCEPTED_EVENTS
    }
    return demand.compute_line_demand(accepted_by_feed)


def trace_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace daily boardings and revenue back to their source files, lines and committed loads."""
    views = create_views(spark, data_dir)
    # Keep the source file column on the accepted rows to avoid a join back to Bronze.
    boardings = union_all(
        accepted_rows(views[name], feed, views.settings, _source_file="_source_file")
        for name, feed in get_feeds(views.settings).items()
        if name in ACCEPTED_EVENTS
    )
    return lineage.trace_to_source(boardings, views["ingest_log"])


def monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the official monthly trip count in two ways and flag complete months."""
    events = materialize_boardings(spark, data_dir, *aggregates.DEMAND_GRAIN, "amount")
    return demand.monthly_trips(events, aggregates.demand_by_zone_hour(events))


def hourly_mode_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each operator's boardings by hour of day."""
    return demand.hourly_mode_profile(create_views(spark, data_dir)["boardings"])


def hourly_profile_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the hourly profiles of each pair of operators."""
    return demand.hourly_profile_correlation(create_views(spark, data_dir)["boardings"])


def day_type_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily demand for business and non-business days, and by day of week."""
    views = create_views(spark, data_dir)
    return demand.day_type_demand(views["boardings"], views["holidays"])


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand and mean fare by operator, day of week and hour."""
    return demand.weekday_hour_heatmap(create_views(spark, data_dir)["boardings"])


def approx_distinct_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct persons for every rollup of month, operator and zone."""
    return demand.estimate_distinct_riders(
        create_views(spark, data_dir)["unified_events"]
    )


def zone_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by descending demand, with cumulative shares."""
    return zones.zone_pareto(create_views(spark, data_dir)["zone_coverage"])


def zone_mode_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each zone's demand by operator and flag the dominant operator."""
    views = create_views(spark, data_dir)
    return zones.zone_mode_split(views["unified_events"], views["zones"])


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize zones by zone type and the operators serving them."""
    return zones.coverage_summary(create_views(spark, data_dir)["zone_coverage"])


def zone_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six ranked zone shortlists used by planners."""
    views = create_views(spark, data_dir)
    events = materialize(views["unified_events"].select(*BOARDING_COLUMNS, "zone_id"))
    coverage = materialize(
        aggregates.zone_coverage(events, views["stations"], views["zones"])
    )
    ranked_zones = aggregates.rail_case_zones(coverage, views["zones"])
    cards = views["registry_current"]
    return zones.zone_shortlists(coverage, ranked_zones, cards, rider_features(events))


def station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalog station with its location and boardings, for the station map."""
    views = create_views(spark, data_dir)
    return zones.compute_station_demand(views["boardings"], views["stations"])


def rail_station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and exits at each rail station."""
    views = create_views(spark, data_dir)
    return rail.station_flows(views["accepted_rail_trips"], views["stations"])


def rail_case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of demand and rail trips relative to the rail study zones."""
    views = create_views(spark, data_dir)
    return rail.case_summary(
        views["rail_case_zones"], views["rail_od_matrix"], views["zones"]
    )


def rail_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the mean duration, distance, fare and speed of rail trips."""
    return rail.trip_stats(create_views(spark, data_dir)["fact_trip"])


def approx_trip_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of rail travel time per zone pair."""
    views = create_views(spark, data_dir)
    return rail.compute_trip_time_quantiles(
        views["accepted_rail_trips"], views["stations"]
    )


def multimode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persons by number of operators used, under both identity resolution assumptions."""
    return riders.multimode_share(create_views(spark, data_dir)["boardings"])


def active_rider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the official active rider count and metrics for a typical rider."""
    boardings = materialize_boardings(spark, data_dir, *BOARDING_COLUMNS)
    return riders.active_rider_summary(rider_features(boardings))


def transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inferred transfers per operator pair, with each pair's share and peak hour."""
    boardings = materialize_boardings(spark, data_dir, *TIMELINE_COLUMNS)
    return riders.transfer_pairs(inferred_transfers(boardings))


def identity_placebo_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row comparing transfers for resolved persons and deliberately mismatched cards."""
    return riders.identity_placebo_test(
        materialize_boardings(spark, data_dir, *TIMELINE_COLUMNS)
    )


def transfer_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by their centrality in the graph of inferred transfers."""
    boardings = materialize_boardings(spark, data_dir, *TIMELINE_COLUMNS, "station_id")
    return riders.rank_transfer_hubs(boardings)
