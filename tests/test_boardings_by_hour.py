"""Test that demand, the date and hour dimensions, coverage and features share one boardings aggregate."""

from datetime import date

import pytest

from farehouse.features.riders import rider_features
from farehouse.gold import aggregates, dimensions
from farehouse.plans.views import Views
from farehouse.plans.warehouse import Warehouse
from farehouse.settings import Settings
from farehouse.sources.tables import TableFolder
from farehouse.storage.table import Table
from tests.support.tables import get_query_plan, to_sorted_tuples


def test_build_aggregates_boardings_once_for_all_volume_tables(
    odd, tmp_path, monkeypatch
):
    written_dfs = {}
    original_write_files = Table.write_files

    def spy_write_files(table, rows, rebalance=True):
        written_dfs[table.path.rpartition("/")[2]] = rows
        return original_write_files(table, rows, rebalance)

    monkeypatch.setattr(Table, "write_files", spy_write_files)
    target_tables = [
        "demand_by_zone_hour",
        "dim_date",
        "dim_hour",
        "zone_coverage",
        "rider_features",
    ]
    persisted_tables = [
        *target_tables,
        "inferred_transfers",
        "unified_events",
        "stations",
    ]
    inputs = TableFolder(odd.spark, odd.folder)
    warehouse = Warehouse(odd.spark, tmp_path)
    Views(odd.spark, inputs, Settings(), warehouse, persisted_tables).many(
        target_tables
    )
    event_files = set(warehouse["unified_events"].inputFiles())
    aggregate_files = set(written_dfs["demand_by_zone_hour"].inputFiles())
    assert aggregate_files and "Exchange" not in get_query_plan(
        written_dfs["demand_by_zone_hour"]
    )
    for name in target_tables:
        input_files = set(written_dfs[name].inputFiles())
        assert aggregate_files <= input_files and not event_files & input_files


@pytest.mark.parametrize(
    ("size", "cutoff"), [(0, None), (600, None), (600, date(2025, 3, 4))]
)
def test_preaggregated_boardings_match_event_level_results(spark, size, cutoff):
    # Synthetic boardings with nulls in every column and many duplicate rows.
    events_df = spark.range(size).selectExpr(
        "string(nullif(id % 4, 0)) AS person_id",
        "date_add(date'2025-03-01', int(nullif(id % 10, 5))) AS event_date",
        "int(nullif(least(id % 6, 3), 1)) AS event_hour",
        "array('TM', 'TU', 'MR', 'XX', NULL)[int(id % 5)] AS operator_code",
        "nullif(id % 4 - 1, 2) AS zone_id",
        "nullif(id % 3, 2) = 0 AS is_transfer",
        "CAST(nullif(id % 15, 7) AS decimal(10,2)) AS amount",
    )
    stations_df = spark.sql("SELECT 'TM' AS operator_code, 1L AS zone_id")
    zones_df = spark.range(-1, 3).selectExpr(
        "id AS zone_id", "'z' AS zone_name", "'t' AS zone_type"
    )
    holidays_df = spark.sql(
        "SELECT date'2025-03-02' AS holiday_date, 'h' AS holiday_name"
    )

    def build_tables(df, weight, hourly_df):
        return [
            to_sorted_tuples(dimensions.dim_date(df, holidays_df)),
            to_sorted_tuples(dimensions.dim_hour(df, weight=weight)),
            to_sorted_tuples(
                aggregates.zone_coverage(df, stations_df, zones_df, weight)
            ),
            to_sorted_tuples(rider_features(events_df, cutoff, by_hour=hourly_df)),
        ]

    aggregated_df = aggregates.boardings_by_hour(events_df)
    assert build_tables(aggregated_df, "boardings", aggregated_df) == build_tables(
        events_df, "1", None
    )
