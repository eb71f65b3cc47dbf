"""Queries for staging, data quality, the card registry, identity resolution and unified events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.governance import integrity
from farehouse.plans.build import build_key_catalogs, build_tables
from farehouse.plans.incremental import HistoryStore
from farehouse.plans.models import ACCEPTED_EVENTS, ACCEPTED_FEEDS
from farehouse.queries.common import create_temp_warehouse, stored, create_views
from farehouse.session import run_concurrently
from farehouse.settings import Settings
from farehouse.silver import identity, quality, registry, stations
from farehouse.sources.tables import TableFolder
from farehouse.storage.scratch import materialize, create_scratch_dir

_SILVER_ONLY_COLUMNS = ("original_row", "_ingested_at", "line_name")


def stage_brt_validations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all BRT turnstile validations with typed columns and rule violations."""
    return create_views(spark, data_dir)["stage_brt_validations"].drop(
        *_SILVER_ONLY_COLUMNS
    )


def stage_bus_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bus payments with typed columns and rule violations."""
    return create_views(spark, data_dir)["stage_bus_transactions"].drop(
        *_SILVER_ONLY_COLUMNS
    )


def stage_cable_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cable-car boardings in local time, with typed columns and rule violations."""
    return create_views(spark, data_dir)["stage_cable_boardings"].drop(
        *_SILVER_ONLY_COLUMNS
    )


def stage_rail_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rail trips with flattened, typed columns and rule violations."""
    return create_views(spark, data_dir)["stage_rail_trips"].drop(*_SILVER_ONLY_COLUMNS)


def stage_registry_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registry changes with typed columns and any rejection reasons."""
    return create_views(spark, data_dir)["stage_registry_log"].drop(
        "warn_rules", *_SILVER_ONLY_COLUMNS
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected rows from all feeds with their rejection reasons and original content."""
    return stored(
        spark, "quarantine_rows", create_views(spark, data_dir)["quarantine_rows"]
    )


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows and their source files per feed and primary rule."""
    return quality.count_quarantined_by_reason(
        create_views(spark, data_dir)["quarantine_rows"]
    )


def quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count evaluated, failing and quarantined rows per feed and rule."""
    return create_views(spark, data_dir)["quality_rule_counts"]


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze row counts with independently derived accepted and quarantined counts."""
    views = create_views(spark, data_dir)
    tables = views.many(["quarantine_rows", *ACCEPTED_FEEDS.values()])
    return quality.reconcile_row_counts(
        {feed: views[feed] for feed in ACCEPTED_FEEDS},
        {feed: tables[name] for feed, name in ACCEPTED_FEEDS.items()},
        tables["quarantine_rows"],
    )


def declined_payment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how rejecting declined payments would affect daily bus boardings and revenue."""
    return quality.declined_payment_impact(
        create_views(spark, data_dir)["accepted_bus_transactions"]
    )


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the SCD Type 2 card history."""
    history = stored(
        spark, "registry_history", create_views(spark, data_dir)["registry_history"]
    )
    checks = [integrity.one_current_version, integrity.version_numbers]
    integrity.enforce_checks(spark, {"registry_history": history}, checks)
    return history


def registry_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every card, whether active or deleted."""
    return create_views(spark, data_dir)["registry_current"]


def registry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row reconciling change, card and version counts."""
    views = create_views(spark, data_dir)
    versions = registry.build_card_versions(views["accepted_registry_log"])
    return registry.counts(views["stage_registry_log"], versions)


def registry_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the change log by load month and return the resulting card history."""
    input_tables = TableFolder(spark, data_dir)
    store = HistoryStore(
        spark, create_scratch_dir(spark, "history"), input_tables["zones"], Settings()
    )
    store.merge_by_month(input_tables["registry_log"])
    return store.read().select(
        "card",
        "version_no",
        *registry.STATE_COLUMNS,
        "valid_from_seq",
        "valid_to_seq",
        "is_current",
    )


def registry_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active cards at the end of each day, by home zone and fare profile."""
    return registry.build_daily_snapshot(
        materialize(create_views(spark, data_dir)["registry_history"])
    )


def boardings_by_card_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly BRT boardings by card state: active, deleted, not yet registered or unknown."""
    views = create_views(spark, data_dir)
    required_columns = ["rider_key", "ts_local", "amount", "event_id"]
    validations, versions = run_concurrently(
        spark,
        lambda: materialize(
            views["accepted_brt_validations"].select(*required_columns)
        ),
        lambda: materialize(
            registry.build_card_versions(views["accepted_registry_log"])
        ),
    )
    return registry.count_boardings_by_card_state(validations, versions)


def unmapped_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw station and card zone names that are missing from the zone table."""
    views = create_views(spark, data_dir)
    return stations.find_unmapped_zones(views["stations"], views["registry_history"])


def rider_key_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write key catalogs for the operators without a registry and count their riders."""
    return build_key_catalogs(
        TableFolder(spark, data_dir), create_temp_warehouse(spark), Settings()
    )


def rider_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rider key's pseudonym and person mapping, plus a rider dimension without raw keys."""
    input_tables = TableFolder(spark, data_dir)
    table_names = ["rider_identity", "dim_rider"]
    return build_tables(
        input_tables, create_temp_warehouse(spark), table_names, Settings()
    )["rider_identity"]


def identity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persons by the number of operators they have a rider key with."""
    return identity.count_persons_by_operator_count(
        create_views(spark, data_dir)["rider_identity"]
    )


def unified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all operators' boardings to one pseudonymized table and check that no rows are lost."""
    input_tables = TableFolder(spark, data_dir)
    table_names = ["unified_events", *ACCEPTED_EVENTS.values()]
    output_tables = build_tables(
        input_tables, create_temp_warehouse(spark), table_names, Settings()
    )
    integrity.enforce_checks(spark, output_tables, [integrity.event_total])
    return output_tables["unified_events"].drop("event_kind")
