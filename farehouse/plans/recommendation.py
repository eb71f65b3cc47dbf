"""Generate the planning report from a built warehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farehouse.functions.columns import alias_columns
from farehouse.operators.frames import create_literal_table, union_all
from farehouse.plans.models import Recipe, as_is
from farehouse.plans.views import apply_recipe
from farehouse.plans.warehouse import Warehouse
from farehouse.reports import demand, rail, riders, zones
from farehouse.session import map_parallel
from farehouse.settings import Settings

_log = logging.getLogger(__name__)

_EVENTS_TABLE = "unified_events"
SECTIONS = {
    "operator_volume": Recipe(demand.operator_volume, [_EVENTS_TABLE]),
    "monthly_trips": Recipe(
        demand.monthly_trips, [_EVENTS_TABLE, "demand_by_zone_hour"]
    ),
    "rules_hit": Recipe(lambda df: df.where("affected > 0"), ["quality_rule_counts"]),
    "zone_pareto": Recipe(zones.zone_pareto, ["zone_coverage"]),
    "zone_mode_split": Recipe(zones.zone_mode_split, [_EVENTS_TABLE, "zone_list"]),
    "hourly_mode_profile": Recipe(demand.hourly_mode_profile, [_EVENTS_TABLE]),
    "hourly_profile_correlation": Recipe(
        demand.hourly_profile_correlation, [_EVENTS_TABLE]
    ),
    "peak_hours": Recipe(lambda df: df.where("is_peak"), ["dim_hour"]),
    "day_type_demand": Recipe(demand.day_type_demand, [_EVENTS_TABLE, "holiday_list"]),
    "weekday_hour_heatmap": Recipe(demand.weekday_hour_heatmap, [_EVENTS_TABLE]),
    "coverage_summary": Recipe(zones.coverage_summary, ["zone_coverage"]),
    "zones_without_service": Recipe(
        lambda df: df.where("no_service"), ["zone_coverage"]
    ),
    "multimode_share": Recipe(riders.multimode_share, [_EVENTS_TABLE]),
    "mode_combinations": Recipe(as_is, ["mode_combinations"]),
    "transfer_pairs": Recipe(riders.transfer_pairs, ["inferred_transfers"]),
    "identity_placebo_test": Recipe(
        riders.identity_placebo_test, [_EVENTS_TABLE], ["transfer_minutes"]
    ),
    "rail_station_flows": Recipe(
        rail.station_flows, ["accepted_rail_trips", "dim_station"]
    ),
    "rail_case_zones": Recipe(as_is, ["rail_case_zones"]),
    "rail_case_summary": Recipe(
        rail.case_summary,
        ["rail_case_zones", "rail_od_matrix", "zone_list"],
        ["case_zones"],
    ),
    "busiest_rail_pairs": Recipe(
        lambda df: df.where("place <= 15"), ["rail_od_matrix"]
    ),
    "rail_trip_stats": Recipe(rail.trip_stats, ["fact_trip"]),
    "zone_shortlists": Recipe(
        zones.zone_shortlists,
        ["zone_coverage", "rail_case_zones", "registry_current", "rider_features"],
    ),
    "active_rider_summary": Recipe(riders.active_rider_summary, ["rider_features"]),
}


def get_required_tables(sections: Mapping[str, Recipe] = SECTIONS) -> list[str]:
    """Return the sorted names of the warehouse tables that the sections depend on."""
    return sorted({name for recipe in sections.values() for name in recipe.input_names})


def write_report(
    warehouse: Warehouse, settings: Settings, sections: Mapping[str, Recipe] = SECTIONS
) -> DataFrame:
    """Write each section to ``reports/planning/<section>`` and return a status row per section.

    A section that fails is reported with its error and does not stop the others.
    """

    def write_section(name: str) -> tuple:
        try:
            section_df = apply_recipe(
                warehouse.spark, sections[name], warehouse, settings
            )
            return (
                name,
                "OK",
                warehouse.report(f"planning/{name}").replace(section_df).count(),
                None,
            )
        except Exception as error:
            _log.exception("the section %s failed", name)
            return (
                name,
                "FAILED",
                None,
                f"{type(error).__name__}: {error}".splitlines()[0],
            )

    schema = "section string, status string, row_count bigint, error string"
    summary = create_literal_table(
        warehouse.spark, map_parallel(warehouse.spark, write_section, sections), schema
    )
    return warehouse.report("planning_sections").replace(summary)


def read_report(warehouse: Warehouse) -> DataFrame:
    """Read the report as one DataFrame, with each section row serialized as JSON in ``figures``.

    A failed or empty section appears as a single row with null ``figures``.
    """
    summary = warehouse.report("planning_sections").read()
    successful_sections = [
        row.section for row in summary.where("status = 'OK'").collect()
    ]
    section_dfs = [
        create_literal_table(warehouse.spark, [], "section string, figures string")
    ]
    for name in successful_sections:
        section_df = warehouse.report(f"planning/{name}").read()
        section_dfs.append(
            section_df.select(
                *alias_columns(section=lit(name), figures="to_json(struct(*))")
            )
        )
    return summary.join(union_all(section_dfs), "section", "left")
