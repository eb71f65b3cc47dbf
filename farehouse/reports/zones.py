"""Demand and service coverage reports by zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit, row_number

from farehouse.functions.columns import (
    alias_columns,
    percent,
    safe_divide,
    global_window,
)
from farehouse.gold.aggregates import operator_column_names
from farehouse.operators.frames import union_all
from farehouse.operators.ranking import get_top_n_per_group
from farehouse.silver.stations import STATION_KEY, UNMAPPED_ZONE
from farehouse.sources.specs import OPERATORS

SHORTLIST_LENGTHS = {
    "busiest": 10,
    "single_mode": 15,
    "other_mode_demand": 15,
    "without_rail": 10,
    "home_cards": 12,
    "usual_origin": 12,
}


def _filter_mapped_zones(df: DataFrame) -> DataFrame:
    return df.where(col("zone_id") != UNMAPPED_ZONE)


def zone_pareto(coverage: DataFrame) -> DataFrame:
    """Rank zones by descending demand and flag those needed to reach 50% and 80% of the total."""
    demand_window = global_window().orderBy(desc("boardings"), "zone_id")
    ranked = _filter_mapped_zones(coverage).withColumns(
        {
            "place": row_number().over(demand_window),
            "so_far": F.sum("boardings").over(demand_window),
            "overall": F.sum("boardings").over(global_window()),
        }
    )
    return ranked.select(
        "zone_id",
        "place",
        "boardings",
        "stations",
        "modes_served",
        *alias_columns(
            share_pct=percent("boardings", "overall"),
            cumulative_pct=percent("so_far", "overall"),
            per_station=safe_divide("boardings", "stations"),
            needed_for_50="(so_far - boardings) * 100 < overall * 50",
            needed_for_80="(so_far - boardings) * 100 < overall * 80",
        ),
    )


def zone_mode_split(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's demand by operator and flag the dominant operator."""
    zone_window = Window.partitionBy("zone_id")
    counts = (
        _filter_mapped_zones(events)
        .groupBy("zone_id", "operator_code")
        .agg(*alias_columns(boardings="count(*)", trips="count_if(NOT is_transfer)"))
    )
    rank = row_number().over(zone_window.orderBy(desc("boardings"), "operator_code"))
    return counts.join(zones, "zone_id", "left").select(
        "zone_id",
        "operator_code",
        "zone_name",
        "boardings",
        "trips",
        *alias_columns(
            share_pct=percent("boardings", F.sum("boardings").over(zone_window)),
            is_dominant=rank == 1,
        ),
    )


def coverage_summary(coverage: DataFrame) -> DataFrame:
    """Summarize zones by type and by the operators that have a station in them."""
    operator_exprs = ", ".join(
        f"IF({stations_col} > 0, '{code}', NULL)"
        for code, stations_col in zip(
            OPERATORS, operator_column_names("stations"), strict=True
        )
    )
    modes_present = f"IF(no_service, '(ninguno)', concat_ws('+', {operator_exprs}))"
    grouped = _filter_mapped_zones(coverage).groupBy(
        "zone_type", *alias_columns(modes_present=modes_present), "modes_served"
    )
    return grouped.agg(
        *alias_columns(
            zone_count="count(*)",
            zone_pct=percent("count(*)", F.sum(count("*")).over(global_window())),
            no_service="count_if(no_service)",
            no_use="count_if(no_use)",
            unused_with_station="count_if(stations > 0 AND boardings = 0)",
            boardings="sum(boardings)",
            zone_ids="concat_ws(',', cast(sort_array(collect_list(zone_id)) AS array<string>))",
        )
    )


def zone_shortlists(
    coverage: DataFrame, case_zones: DataFrame, cards: DataFrame, features: DataFrame
) -> DataFrame:
    """Build six top-N zone lists for planners, with rail coverage and case study flags."""
    candidates = {
        "busiest": coverage.select("zone_id", "boardings"),
        "single_mode": coverage.where("modes_served = 1").select(
            "zone_id", "boardings"
        ),
        "other_mode_demand": case_zones.select("zone_id", "other_boardings"),
        "without_rail": case_zones.where("NOT has_rail").select(
            "zone_id", "other_boardings"
        ),
        "home_cards": cards.where("active").groupBy("home_zone_id").count(),
        "usual_origin": features.groupBy("top_zone_id").count(),
    }
    zone_metrics = union_all(
        df.toDF("zone_id", "measure").withColumns(
            {"list_name": lit(name), "length": lit(SHORTLIST_LENGTHS[name])}
        )
        for name, df in candidates.items()
    )
    order_by = [desc("measure"), asc_nulls_last("zone_id")]
    return (
        get_top_n_per_group(
            zone_metrics, ["list_name"], order_by, max(SHORTLIST_LENGTHS.values())
        )
        .where("place <= length")
        .join(case_zones, "zone_id", "left")
        .select("list_name", "place", "zone_id", "measure", "has_rail", "in_case")
    )


def compute_station_demand(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Return every catalog station with its coordinates and boardings for the dashboard map."""
    station_counts = events.groupBy(*STATION_KEY).agg(
        *alias_columns(boardings="count(*)", trips="count_if(NOT is_transfer)")
    )
    return (
        stations.select(
            *STATION_KEY, "station_name", "line_name", "zone_id", "lat", "lon"
        )
        .join(station_counts, list(STATION_KEY), "left")
        .fillna({"boardings": 0, "trips": 0})
    )
