"""Shared helpers for the query entry points."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.bronze.lake import Lake
from farehouse.plans.views import Views
from farehouse.plans.warehouse import Warehouse
from farehouse.sources.tables import TableFolder
from farehouse.storage.scratch import materialize, create_scratch_dir

# Load timestamp for replayed messages, fixed so that replays are deterministic.
REPLAY_LOAD_TIME = datetime(2025, 7, 15)


def create_views(spark: SparkSession, data_dir: str) -> Views:
    """Expose the warehouse tables as lazy views over ``data_dir``."""
    return Views(spark, TableFolder(spark, data_dir))


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def create_temp_lake(input_tables: TableFolder, *table_names: str) -> Lake:
    """Create a temporary lake seeded with a copy of the named tables."""
    lake = Lake(input_tables.spark, create_scratch_dir(input_tables.spark, "lake"))
    lake.import_tables(input_tables, table_names)
    return lake


def stored(spark: SparkSession, table_name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in a temporary warehouse and read it back."""
    return create_temp_warehouse(spark).table(table_name).replace(df)


def materialize_boardings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the selected boarding columns for jobs that read them more than once."""
    view_name = "unified_events" if "zone_id" in columns else "boardings"
    return materialize(
        create_views(spark, data_dir)[view_name].select(*columns), compression="zstd"
    )
