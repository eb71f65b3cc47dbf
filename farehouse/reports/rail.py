"""Reports on rail stations, rail trips and the rail case study zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from farehouse.functions.columns import alias_columns, percent, safe_divide, total
from farehouse.gold.aggregates import ZONE_PAIR, flag_case_study_zones, with_trip_zones
from farehouse.operators.frames import union_all
from farehouse.settings import CASE_ZONES

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def station_flows(accepted_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count entries and exits at each rail station in the catalog."""
    unpivot_expr = (
        "stack(2, station_id, true, exit_station_id, false) AS (station_id, is_entry)"
    )
    flows = (
        accepted_trips.selectExpr(unpivot_expr)
        .groupBy("station_id")
        .agg(
            *alias_columns(entries="count_if(is_entry)", exits="count_if(NOT is_entry)")
        )
    )
    return (
        stations.where("operator_code = 'MR'")
        .select("station_id", "station_name", "zone_id", "km")
        .join(flows, "station_id", "left")
        .fillna({"entries": 0, "exits": 0})
    )


def case_summary(
    ranked_zones: DataFrame,
    od_matrix: DataFrame,
    zones: DataFrame,
    case_zones: Sequence[str] = CASE_ZONES,
) -> DataFrame:
    """Summarize the rail case study in one row.

    Reports non-rail demand in rail and study zones, and rail trips to or from study zones.
    """
    zone_flags = flag_case_study_zones(zones, case_zones)
    od_pairs = od_matrix.join(
        zone_flags.toDF("entry_zone_id", "from_case"), "entry_zone_id", "left"
    ).join(zone_flags.toDF("exit_zone_id", "to_case"), "exit_zone_id", "left")
    demand_filters = {
        "pct_with_rail": "has_rail",
        "pct_in_case": "in_case",
        "pct_case_without_rail": "in_case AND NOT has_rail",
    }
    trip_filters = {
        "trips": "true",
        "from_case": "from_case",
        "to_case": "to_case",
        "within_case": "from_case AND to_case",
        "same_zone": "entry_zone_id = exit_zone_id",
    }
    shares = {
        name: percent(
            f"sum(IF({condition}, other_boardings, 0))", "sum(other_boardings)"
        )
        for name, condition in demand_filters.items()
    }
    trip_counts = {
        name: total(f"IF({condition}, trips, 0)")
        for name, condition in trip_filters.items()
    }
    return union_all([ranked_zones, od_pairs]).agg(
        *alias_columns(
            zone_count="count(zone_id)",
            rail_zones="count_if(has_rail)",
            case_zones="count_if(in_case)",
            **shares,
            **trip_counts,
        )
    )


def trip_stats(fact_trip: DataFrame) -> DataFrame:
    """Return one row with mean duration, distance and fare, plus speed where distance is known."""
    hours_with_distance = (
        "sum(duration_s) FILTER (WHERE distance_km IS NOT NULL) / 3600"
    )
    return fact_trip.agg(
        *alias_columns(
            trips="count(*)",
            trips_without_km="count_if(distance_km IS NULL)",
            mean_minutes="avg(duration_s) / 60",
            mean_km="avg(distance_km)",
            mean_fare=safe_divide("sum(amount)", "count(amount)"),
            speed_kmh=safe_divide("sum(distance_km)", hours_with_distance),
        )
    )


def compute_trip_time_quantiles(
    accepted_trips: DataFrame, stations: DataFrame
) -> DataFrame:
    """Estimate p50, p90 and p99 reported durations per zone pair using bounded-size sketches."""
    quantiles = percentile_approx("duration_s", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        with_trip_zones(accepted_trips.where("duration_s IS NOT NULL"), stations)
        .groupBy(*ZONE_PAIR)
        .agg(*alias_columns(trips="count(*)", q=quantiles))
        .select(
            *ZONE_PAIR,
            "trips",
            *alias_columns(p50_s="q[0]", p90_s="q[1]", p99_s="q[2]"),
        )
    )
