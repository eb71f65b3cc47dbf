"""Dashboard aggregates. Events are always aggregated before any join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, rank, row_number, when

from farehouse.functions.columns import (
    alias_columns,
    percent,
    safe_divide,
    total,
    sum_money,
    global_window,
)
from farehouse.settings import CASE_ZONES
from farehouse.silver.stations import UNMAPPED_ZONE, with_zone
from farehouse.sources.specs import OPERATORS
from farehouse.storage.scratch import materialize

DEMAND_GRAIN = ("event_date", "event_hour", "operator_code", "zone_id", "is_transfer")
ZONE_PAIR = ("entry_zone_id", "exit_zone_id")


def operator_column_names(measure: str) -> list[str]:
    """Return the per-operator column names for a measure, such as ``boardings_tm``."""
    return [f"{measure}_{code.lower()}" for code in OPERATORS]


def count_per_operator(measure: str, weight: str = "1") -> list[Column]:
    """Return a weighted row count per operator, aliased using ``operator_column_names``."""

    def count_matching(condition: Column) -> Column:
        return (
            count_if(condition)
            if weight == "1"
            else total(when(condition, expr(weight)))
        )

    return [
        count_matching(col("operator_code") == code).alias(name)
        for code, name in zip(OPERATORS, operator_column_names(measure), strict=True)
    ]


def demand_by_zone_hour(events: DataFrame) -> DataFrame:
    """Aggregate boardings and revenue by date, hour, operator, zone and transfer flag."""
    return events.groupBy(*DEMAND_GRAIN).agg(
        *alias_columns(boardings="count(*)", amount=sum_money())
    )


def boardings_by_hour(events: DataFrame) -> DataFrame:
    """Materialize ``demand_by_zone_hour`` for tables that only need volumes by hour or zone."""
    return materialize(demand_by_zone_hour(events))


def zone_coverage(
    events: DataFrame, stations: DataFrame, zones: DataFrame, weight: str = "1"
) -> DataFrame:
    """Count stations and boardings per zone, including zones that have neither.

    Each row of ``events`` represents ``weight`` boardings.
    """

    def count_by_zone(df: DataFrame, measure: str, weight: str = "1") -> DataFrame:
        return df.groupBy("zone_id").agg(
            *count_per_operator(measure, weight), total(weight).alias(measure)
        )

    modes_served = " + ".join(
        f"int({name} > 0)" for name in operator_column_names("stations")
    )
    return (
        zones.join(count_by_zone(stations, "stations"), "zone_id", "left")
        .join(count_by_zone(events, "boardings", weight), "zone_id", "left")
        .fillna(0)
        .select(
            "zone_id",
            "zone_name",
            "zone_type",
            *operator_column_names("stations"),
            "stations",
            *alias_columns(modes_served=modes_served),
            *operator_column_names("boardings"),
            "boardings",
            *alias_columns(no_service="stations = 0", no_use="boardings = 0"),
        )
    )


def collect_operators() -> Column:
    """Aggregate a group's distinct operators into a sorted array, shuffling only four booleans."""
    operator_exprs = ", ".join(
        f"IF(any(operator_code = '{code}'), '{code}', NULL)"
        for code in sorted(OPERATORS)
    )
    return expr(f"split(concat_ws('+', {operator_exprs}), '[+]')")


def mode_combinations(events: DataFrame) -> DataFrame:
    """Count persons and boardings by the set of operators used; each person is counted once."""
    person_modes = events.groupBy("person_id").agg(
        *alias_columns(modes=collect_operators(), rides="count(*)")
    )
    return person_modes.groupBy(
        *alias_columns(combination="array_join(modes, '+')", n_modes="size(modes)")
    ).agg(
        *alias_columns(
            persons="count(*)",
            boardings="sum(rides)",
            boardings_per_person=safe_divide("sum(rides)", "count(*)"),
        )
    )


def flag_case_study_zones(
    zones: DataFrame, case_zones: Sequence[str] = CASE_ZONES
) -> DataFrame:
    """Flag the zones in the rail case study, excluding the unmapped placeholder zone."""
    return zones.where(col("zone_id") != UNMAPPED_ZONE).select(
        "zone_id", col("zone_key").isin(*case_zones).alias("in_case")
    )


def rail_case_zones(
    coverage: DataFrame, zones: DataFrame, case_zones: Sequence[str] = CASE_ZONES
) -> DataFrame:
    """Rank zones by non-rail boardings to show whether rail coverage matches demand."""
    non_rail_boardings = col("boardings") - col("boardings_mr")
    label = (
        "CASE WHEN NOT in_case THEN 'outside_case' WHEN stations_mr > 0 THEN 'case_with_rail' "
        "ELSE 'case_without_rail' END"
    )
    return coverage.join(flag_case_study_zones(zones, case_zones), "zone_id").select(
        "zone_id",
        "zone_name",
        "in_case",
        *alias_columns(
            other_boardings=non_rail_boardings,
            rail_boardings="boardings_mr",
            rail_stations="stations_mr",
            has_rail="stations_mr > 0",
            demand_rank=rank().over(global_window().orderBy(non_rail_boardings.desc())),
            demand_share=safe_divide(
                non_rail_boardings, F.sum(non_rail_boardings).over(global_window())
            ),
            rail_pct=percent("boardings_mr", "boardings"),
            case_label=label,
        ),
    )


def with_trip_zones(accepted_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add entry and exit zone IDs to rail trips."""
    trips = with_zone(accepted_trips, stations, "station_id", "entry_zone_id")
    return with_zone(trips, stations, "exit_station_id", "exit_zone_id")


def rail_od_matrix(accepted_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the rail origin-destination matrix with mean duration, share and rank per zone pair."""
    zone_pairs = (
        with_trip_zones(accepted_trips, stations)
        .groupBy(*ZONE_PAIR)
        .agg(
            *alias_columns(
                trips="count(*)", duration_s="sum(duration_s)", amount=sum_money()
            )
        )
    )
    return zone_pairs.withColumns(
        {
            "mean_minutes": safe_divide("duration_s", "trips") / 60,
            "share_pct": percent("trips", F.sum("trips").over(global_window())),
            "place": row_number().over(
                global_window().orderBy(desc("trips"), *ZONE_PAIR)
            ),
        }
    )
