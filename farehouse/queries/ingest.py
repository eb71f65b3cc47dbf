"""Queries for Bronze ingestion, validation and maintenance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farehouse.bronze import audit, load, restore, upkeep
from farehouse.bronze.lake import BRONZE_TABLES, Lake, Run, with_source_name
from farehouse.bronze.publish import publish_files
from farehouse.bronze.triage import OK
from farehouse.functions.columns import alias_columns
from farehouse.operators.joins import lookup
from farehouse.queries.common import create_temp_lake, create_temp_warehouse
from farehouse.sources import messages
from farehouse.sources.specs import (
    BUS,
    CATALOG_COLUMNS,
    CATALOGS,
    FILE_SOURCES,
    ORIGIN_KEY,
    RAIL,
    REGISTRY,
    Source,
)
from farehouse.sources.tables import SCHEMAS, TableFolder
from farehouse.storage.scratch import create_scratch_dir

PURGE_DATE = date(2026, 5, 15)


def _load_into_temp_lake(
    spark: SparkSession, data_dir: str, sources: Sequence[Source]
) -> tuple[Lake, DataFrame]:
    input_tables = TableFolder(spark, data_dir)
    lake = create_temp_lake(input_tables, "ingest_log")
    return lake, load.load_files(lake, input_tables["source_files"], sources)


def ingest_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batch and CDC files and return each file's status and line counts.

    The loaded tables can then be queried as the views ``bronze_<table>``.
    """
    lake, report = _load_into_temp_lake(spark, data_dir, FILE_SOURCES)
    lake.register_views(prefix="bronze_")
    count_columns = ["lines_read", "rows_written", "rows_malformed"]
    return report.select(
        "file_id", "source_name", "file_hash", "status", *count_columns
    )


def ingest_bus_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new bus files and return every stored data line, parsed or malformed."""
    lake, _ = _load_into_temp_lake(spark, data_dir, [BUS])
    return lake.lines(BUS).select(
        *ORIGIN_KEY,
        *BUS.columns,
        "partition_day",
        "default_partition",
        "reason",
        "raw_line",
    )


def ingest_rail_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new rail files and return every stored line, keeping numbers as raw strings."""
    lake, _ = _load_into_temp_lake(spark, data_dir, [RAIL])
    entry_exit_columns = alias_columns(
        entry_station="entry_point.station",
        entry_ts="entry_point.ts",
        exit_station="exit_point.station",
        exit_ts="exit_point.ts",
    )
    trip_columns = ["trip_id", "card", *entry_exit_columns, "fare_gtq", "duration_s"]
    return lake.lines(RAIL).select(
        *ORIGIN_KEY,
        *trip_columns,
        "partition_day",
        "default_partition",
        "reason",
        "raw_line",
    )


def ingest_registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new CDC files and return every stored data line without applying the changes."""
    lake, _ = _load_into_temp_lake(spark, data_dir, [REGISTRY])
    return lake.lines(REGISTRY).select(
        *ORIGIN_KEY, *REGISTRY.columns, "partition_day", "reason", "raw_line"
    )


def ingest_station_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new catalog snapshots into a common schema and flag each operator's latest."""
    lake, report = _load_into_temp_lake(spark, data_dir, CATALOGS)
    loaded_files = report.where(col("status") == OK)
    latest_received = loaded_files.groupBy("source_name").agg(
        F.max("received_at").alias("newest")
    )
    snapshots = with_source_name(
        "station_catalog", lake.table("station_catalog").read()
    )
    return lookup(snapshots, latest_received, ["source_name"]).select(
        *ORIGIN_KEY,
        "operator_code",
        *CATALOG_COLUMNS,
        "_ingested_at",
        *alias_columns(is_latest="_ingested_at = newest"),
    )


def ingest_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load that crashes before commit, rerun it twice and report the lake contents."""
    input_tables = TableFolder(spark, data_dir)
    lake = create_temp_lake(input_tables, "ingest_log")
    files = input_tables["source_files"]
    load.store_lines(lake, files, [BUS, RAIL, REGISTRY], Run())
    load.load_files(lake, files)
    load.load_files(lake, files)
    return audit.lake_contents(lake)


def publish_file_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the streaming feeds' new files to a directory and return the published messages."""
    input_tables = TableFolder(spark, data_dir)
    outbox_dir = create_scratch_dir(spark, "outbox")
    lake = create_temp_lake(input_tables, "ingest_log")
    publish_files(lake, input_tables["source_files"], messages.folder_sink(outbox_dir))
    published = spark.read.schema(SCHEMAS["topic_messages"]).parquet(outbox_dir)
    return messages.with_origin(published).select(
        "topic",
        *alias_columns(
            file_hash="_file_hash",
            line_number="_source_line_number",
            source_file="_source_file",
            msg_key="string(msg_key)",
            msg_value="string(msg_value)",
        ),
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source file's lines with its Bronze rows and write a CSV report."""
    input_tables = TableFolder(spark, data_dir)
    report = create_temp_warehouse(spark).reconciliation_report()
    return report.replace(
        audit.reconcile_sources(input_tables["source_files"], input_tables)
    )


def restore_lost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of Bronze from the raw files and report restored lines per committed file."""
    input_tables = TableFolder(spark, data_dir)
    lake = create_temp_lake(input_tables, *BRONZE_TABLES, "ingest_log")
    return restore.restore_missing_lines(lake, input_tables["source_files"])


def verify_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volumes, lineage gaps, duplicates and conflicting IDs for each of the five feeds."""
    return audit.verify_bronze(TableFolder(spark, data_dir))


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge a copy of each rider-key table as of ``PURGE_DATE``; count deleted and retained rows."""
    lake = create_temp_lake(TableFolder(spark, data_dir), *upkeep.RIDER_KEY_TABLES)
    return upkeep.purge(lake, PURGE_DATE)
