"""Queries that profile the source files and raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.profiling import changes, columns, files, keys, times
from farehouse.queries.common import create_views
from farehouse.silver.registry import get_latest_card_states
from farehouse.sources.specs import EVENT_FEEDS, FEEDS
from farehouse.sources.tables import TableFolder

_FEED_NAMES = [feed.name for feed in FEEDS]


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, hash, encoding, delimiter and malformed lines of each source file."""
    return files.build_file_inventory(TableFolder(spark, data_dir)["source_files"])


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and types of each JSON path in the rail files."""
    return files.profile_json_paths(TableFolder(spark, data_dir)["source_files"])


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List undeclared fields in the rail files and when each first appeared."""
    return files.detect_json_schema_drift(TableFolder(spark, data_dir)["source_files"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's nulls, placeholder values, distinct values and inferred type."""
    return columns.profile_columns(TableFolder(spark, data_dir), _FEED_NAMES)


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common value patterns in each raw column."""
    return columns.profile_value_patterns(TableFolder(spark, data_dir), _FEED_NAMES)


def domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of low-cardinality columns in the event feeds."""
    table_names = [feed.name for feed in EVENT_FEEDS]
    return columns.list_domain_values(TableFolder(spark, data_dir), table_names)


def semantic_column_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify time, rider key, money and zone columns by name and score how well their values fit."""
    table_names = [*_FEED_NAMES, "station_catalog"]
    return columns.infer_column_roles(TableFolder(spark, data_dir), table_names)


def date_format_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare day-first and month-first parsing of bus dates against the service period."""
    views = create_views(spark, data_dir)
    return times.probe_date_formats(
        views["bus_transactions"], views["accepted_brt_validations"]
    )


def clock_alignment_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and time zone suffixes by operator and hour of day."""
    return times.probe_clock_alignment(TableFolder(spark, data_dir))


def bronze_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, load-date fallbacks and time range per event feed and day partition."""
    views = create_views(spark, data_dir)
    return times.audit_partitions(views, views["accepted_brt_validations"])


def key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each operator's rider keys for nulls, padding, case variants and format validity."""
    return keys.profile_key_quality(TableFolder(spark, data_dir))


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overlap in the numeric part of rider keys across operators and the registry."""
    return keys.measure_key_overlap(TableFolder(spark, data_dir))


def opaque_key_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cable-car tokens that are unkeyed hashes of a card number."""
    return keys.probe_opaque_keys(TableFolder(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best-matching catalog column and the unmatched codes for each station column."""
    return keys.measure_catalog_coverage(TableFolder(spark, data_dir))


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of registry coverage for the cards in the BRT feed."""
    views = create_views(spark, data_dir)
    return keys.measure_registry_coverage(
        views, get_latest_card_states(views["accepted_registry_log"])
    )


def change_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw change log by key format and operation."""
    return changes.profile_change_log(TableFolder(spark, data_dir)["registry_log"])


def change_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare change log ordering by sequence number and by commit time."""
    return changes.audit_change_order(
        create_views(spark, data_dir)["accepted_registry_log"]
    )


def change_op_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen most common per-card sequences of change operations."""
    return changes.change_op_patterns(
        create_views(spark, data_dir)["accepted_registry_log"]
    )
