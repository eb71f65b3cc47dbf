"""Load fare data into a lake, build a warehouse from it, and validate and report on both.

Commands exit with 0 on success, 1 if a data check fails, and 2 if the command could not run.
"""

from __future__ import annotations

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.bronze import audit, upkeep
from farehouse.bronze.lake import (
    BRONZE_TABLES,
    DATA_TABLES,
    INGEST_LOG,
    QUARANTINE_TABLE,
    Lake,
    Run,
)
from farehouse.bronze.load import load_files
from farehouse.bronze.publish import publish_files
from farehouse.bronze.restore import restore_missing_lines
from farehouse.bronze.triage import FAILED
from farehouse.errors import DataError, FarehouseError
from farehouse.governance import lineage
from farehouse.governance.integrity import IS_FAILED_ERROR
from farehouse.governance.privacy import raw_key_scan
from farehouse.plans import build as building
from farehouse.plans.export import export_csv, reconcile_dashboard
from farehouse.plans.full_run import FullRun
from farehouse.plans.recommendation import write_report
from farehouse.plans.warehouse import Warehouse
from farehouse.queries.catalog import get_all_queries
from farehouse.session import get_session, map_parallel
from farehouse.settings import Settings
from farehouse.sources import messages
from farehouse.sources.deliveries import read_landing_folder
from farehouse.sources.specs import FILE_SOURCES, SOURCES, STREAMING_SOURCES, Source
from farehouse.sources.tables import SCHEMAS, TableFolder, read_tables
from farehouse.streaming import consumer
from farehouse.streaming.job import BATCH_SECONDS, run_until_signalled
from farehouse.streaming.replay import folder_stream

Command = Callable[[SparkSession, Namespace], bool]
Option = Callable[[argparse.ArgumentParser], object]

_MAX_DISPLAY_ROWS = 50
_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def _register_command(name: str, *options: Option) -> Callable[[Command], Command]:
    """Register a subcommand handler. Handlers return True if all their checks pass."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _option(flag: str, description: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(flag, help=description, **kwargs)


def _source_option(sources: Sequence[Source]) -> Option:
    names = [source.name for source in sources]
    return _option(
        "--sources", "all by default", nargs="+", choices=names, default=names
    )


def _add_transport_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--outbox", help="a folder that carries the messages")
    group.add_argument(
        "--kafka", help="bootstrap servers of the broker that carries them"
    )


def _add_settings_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "build settings", argument_default=argparse.SUPPRESS
    )
    group.add_argument("--shared-identity", action=argparse.BooleanOptionalAction)
    group.add_argument("--local-zone")
    group.add_argument("--double-read-seconds", type=int)
    group.add_argument("--transfer-minutes", type=int)
    group.add_argument("--peak-factor", type=float)
    group.add_argument("--cutoff", type=date.fromisoformat)
    group.add_argument("--case-zones", nargs="+")
    group.add_argument("--declined-codes", nargs="+")


_LAKE_OPTION = _option("--lake", "folder of the Bronze tables", required=True)
_WAREHOUSE_OPTION = _option(
    "--warehouse", "folder of the built tables and reports", required=True
)
_LANDING_OPTION = _option(
    "--landing", "folder with one sub-folder of files per source", required=True
)
_LOOKUPS_OPTION = _option(
    "--lookups", "folder with zones and holidays as CSV or Parquet", required=True
)
_TABLES_OPTION = _option(
    "--tables", "folder with the input tables as <name>.parquet", required=True
)
_BATCH_MESSAGES_OPTION = _option(
    "--batch-messages", "messages per Kafka batch", type=int, default=500_000
)


def _get_selected_sources(args: Namespace) -> list[Source]:
    return [SOURCES[name] for name in dict.fromkeys(args.sources)]


def _settings(args: Namespace) -> Settings:
    arg_values = vars(args)
    return Settings(
        **{f.name: arg_values[f.name] for f in fields(Settings) if f.name in arg_values}
    )


def _show_and_check(df: DataFrame, failure_condition: str | None = None) -> bool:
    """Preview the failing rows, or ``df`` if there are none. Return True if no rows fail."""
    if failure_condition is None:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
        return True
    failures = df.where(failure_condition)
    passed = failures.isEmpty()
    (df if passed else failures).show(_MAX_DISPLAY_ROWS, truncate=False)
    return passed


@_register_command("import", _LAKE_OPTION, _TABLES_OPTION)
def _import(spark: SparkSession, args: Namespace) -> bool:
    """Initialize a lake from existing Bronze tables and an ingest log stored as Parquet."""
    source_tables = TableFolder(spark, args.tables)
    Lake(spark, args.lake).import_tables(source_tables, [*BRONZE_TABLES, INGEST_LOG])
    return True


@_register_command("load", _LAKE_OPTION, _LANDING_OPTION, _source_option(FILE_SOURCES))
def _load(spark: SparkSession, args: Namespace) -> bool:
    """Load new catalog, bus, rail and registry files into Bronze."""
    files = read_landing_folder(spark, args.landing, _get_selected_sources(args))
    return _show_and_check(
        load_files(Lake(spark, args.lake), files, _get_selected_sources(args)),
        f"status = '{FAILED}'",
    )


@_register_command(
    "publish",
    _LAKE_OPTION,
    _LANDING_OPTION,
    _add_transport_options,
    _source_option(STREAMING_SOURCES),
)
def _publish(spark: SparkSession, args: Namespace) -> bool:
    """Publish the lines of new rapid-bus and cable-car files as messages."""
    sink = (
        messages.kafka_sink(args.kafka)
        if args.kafka
        else messages.folder_sink(args.outbox)
    )
    files = read_landing_folder(spark, args.landing, _get_selected_sources(args))
    report = publish_files(
        Lake(spark, args.lake), files, sink, _get_selected_sources(args)
    )
    return _show_and_check(report, f"status = '{FAILED}'")


@_register_command(
    "consume",
    _LAKE_OPTION,
    _add_transport_options,
    _source_option(STREAMING_SOURCES),
    _BATCH_MESSAGES_OPTION,
    _option("--batch-files", "files per batch of a folder; all by default", type=int),
    _option("--continuous", "run until interrupted", action="store_true"),
    _option("--interval", "seconds between batches", type=float, default=BATCH_SECONDS),
    _option(
        "--keep-untraceable",
        "store messages without an origin too",
        action="store_true",
    ),
)
def _consume(spark: SparkSession, args: Namespace) -> bool:
    """Ingest pending messages into Bronze."""
    lake, run = Lake(spark, args.lake), Run()

    def create_consumer_and_stream(
        source: Source,
    ) -> tuple[consumer.Consumer, DataFrame]:
        if args.kafka:
            stream_name = "broker"
            stream = messages.kafka_stream(
                spark, args.kafka, source.name, args.batch_messages
            )
        else:
            stream_name = "outbox"
            stream = folder_stream(
                spark, args.outbox, SCHEMAS["topic_messages"], args.batch_files
            )
        require_origin = not args.keep_untraceable
        return (
            consumer.Consumer(
                lake, source, stream_name, run, require_origin=require_origin
            ),
            stream,
        )

    consumers = [
        create_consumer_and_stream(source) for source in _get_selected_sources(args)
    ]
    jobs = [source_consumer.job(stream) for source_consumer, stream in consumers]
    if args.continuous:
        run_until_signalled(jobs, args.interval)
    else:
        map_parallel(spark, lambda job: job.drain(), jobs)
    for source_consumer, _ in consumers:
        source_consumer.log_run()
    return _show_and_check(lake.table(INGEST_LOG).read().where(f"run_id = '{run.id}'"))


@_register_command(
    "reset",
    _LAKE_OPTION,
    _source_option(STREAMING_SOURCES),
    _option("--confirm", "really discard; otherwise only report", action="store_true"),
)
def _reset(spark: SparkSession, args: Namespace) -> bool:
    """Discard a streaming source's rows and progress so that the next consume rebuilds it."""
    for source in _get_selected_sources(args):
        counts = consumer.reset(Lake(spark, args.lake), source, args.confirm)
        print(source.name, "discarded" if args.confirm else "would discard", counts)
    return True


@_register_command(
    "reconcile",
    _LAKE_OPTION,
    _LANDING_OPTION,
    _WAREHOUSE_OPTION,
    _source_option(list(SOURCES.values())),
)
def _reconcile(spark: SparkSession, args: Namespace) -> bool:
    """Reconcile the lines of each source file with its rows in Bronze."""
    files = read_landing_folder(spark, args.landing, _get_selected_sources(args))
    bronze = Lake(spark, args.lake).as_loaded()
    report = Warehouse(spark, args.warehouse).reconciliation_report()
    results = report.replace(
        audit.reconcile_sources(files, bronze, _get_selected_sources(args))
    )
    return _show_and_check(results, audit.IS_MISMATCH)


@_register_command(
    "restore", _LAKE_OPTION, _LANDING_OPTION, _source_option(list(SOURCES.values()))
)
def _restore(spark: SparkSession, args: Namespace) -> bool:
    """Restore lines missing from committed loads by rereading the source files."""
    files = read_landing_folder(spark, args.landing, _get_selected_sources(args))
    report = restore_missing_lines(
        Lake(spark, args.lake), files, _get_selected_sources(args)
    )
    return _show_and_check(report.where("first_lost_line IS NOT NULL"))


@_register_command(
    "build", _LAKE_OPTION, _LOOKUPS_OPTION, _WAREHOUSE_OPTION, _add_settings_options
)
def _build(spark: SparkSession, args: Namespace) -> bool:
    """Build and test staging, Silver, Gold and features."""
    inputs = building.build_inputs(
        Lake(spark, args.lake), TableFolder(spark, args.lookups)
    )
    results = building.build_warehouse(
        inputs, Warehouse(spark, args.warehouse), _settings(args)
    )
    return _show_and_check(results, IS_FAILED_ERROR)


@_register_command(
    "run",
    _LAKE_OPTION,
    _LANDING_OPTION,
    _LOOKUPS_OPTION,
    _WAREHOUSE_OPTION,
    _option("--kafka", "bootstrap servers of a broker to drain as well"),
    _BATCH_MESSAGES_OPTION,
    _option("--no-streaming", "leave out the streamed feeds", action="store_true"),
    _option("--no-build", "stop after loading and reconciling", action="store_true"),
    _option(
        "--lenient", "build even if a file does not reconcile", action="store_true"
    ),
    _option(
        "--twice", "run twice and prove that no table changed", action="store_true"
    ),
    _add_settings_options,
)
def _run(spark: SparkSession, args: Namespace) -> bool:
    """Load all pending data, reconcile it and build the warehouse."""
    streams = {
        source: messages.kafka_stream(
            spark, args.kafka, source.name, args.batch_messages
        )
        for source in (STREAMING_SOURCES if args.kafka else ())
    }
    full_run = FullRun(
        Lake(spark, args.lake),
        Warehouse(spark, args.warehouse),
        read_landing_folder(spark, args.landing),
        TableFolder(spark, args.lookups),
        streams,
        _settings(args),
        streaming=not args.no_streaming,
        building=not args.no_build,
        strict=not args.lenient,
    )
    if args.twice:
        return _show_and_check(full_run.prove_idempotence(), "NOT identical")
    result = full_run.run()
    if args.no_build:
        return _show_and_check(result.reconciliation)
    return _show_and_check(result.checks, IS_FAILED_ERROR)


@_register_command("catalogs", _LAKE_OPTION, _WAREHOUSE_OPTION, _add_settings_options)
def _build_catalogs(spark: SparkSession, args: Namespace) -> bool:
    """Build rider key catalogs for operators that have no registry."""
    lake = Lake(spark, args.lake)
    warehouse = Warehouse(spark, args.warehouse)
    return _show_and_check(
        building.build_key_catalogs(lake, warehouse, _settings(args))
    )


@_register_command("check", _LAKE_OPTION, _WAREHOUSE_OPTION)
def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run the integrity checks on a built warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = read_tables(spark, Lake(spark, args.lake), DATA_TABLES)
    tables |= read_tables(
        spark, warehouse, [*building.WAREHOUSE_TABLES, *building.LOOKUP_TABLES]
    )
    return _show_and_check(building.check_warehouse(tables, warehouse), IS_FAILED_ERROR)


@_register_command("scan", _WAREHOUSE_OPTION)
def _scan_raw_keys(spark: SparkSession, args: Namespace) -> bool:
    """Scan the Gold and feature tables for raw rider keys."""
    warehouse = Warehouse(spark, args.warehouse)
    results = raw_key_scan(
        warehouse, building.PUBLIC_TABLES, restricted=["rider_identity"]
    )
    return _show_and_check(
        warehouse.report("raw_key_scan").replace(results), "NOT passed"
    )


@_register_command(
    "export",
    _WAREHOUSE_OPTION,
    _option("--to", "folder for the CSV tables", required=True),
    _option("--facts", "export the two facts as well", action="store_true"),
    _option("--only", "export just these tables", nargs="+"),
)
def _export(spark: SparkSession, args: Namespace) -> bool:
    """Export the dashboard's tables as CSV."""
    return _show_and_check(
        export_csv(Warehouse(spark, args.warehouse), args.to, args.facts, args.only)
    )


@_register_command(
    "check-export",
    _WAREHOUSE_OPTION,
    _option("--to", "folder of the CSV tables", required=True),
    _option("--facts", "expect the two facts as well", action="store_true"),
)
def _check_export(spark: SparkSession, args: Namespace) -> bool:
    """Reconcile the dashboard KPIs in the CSV export with the warehouse."""
    results = reconcile_dashboard(Warehouse(spark, args.warehouse), args.to, args.facts)
    return _show_and_check(results, "NOT matches")


@_register_command(
    "trace",
    _LAKE_OPTION,
    _WAREHOUSE_OPTION,
    _option("--on", "only this day", type=date.fromisoformat),
)
def _trace_lineage(spark: SparkSession, args: Namespace) -> bool:
    """Write a report tracing daily boardings and revenue to their source files, lines and loads."""
    lake = Lake(spark, args.lake)
    warehouse = Warehouse(spark, args.warehouse)
    events = warehouse["unified_events"].where(
        f"event_date = '{args.on}'" if args.on else "true"
    )
    boardings = lineage.with_bronze_lineage(events, lake)
    source_lineage = lineage.trace_to_source(boardings, lake.table(INGEST_LOG).read())
    return _show_and_check(warehouse.report("trace_to_source").replace(source_lineage))


@_register_command("report", _WAREHOUSE_OPTION, _add_settings_options)
def _report(spark: SparkSession, args: Namespace) -> bool:
    """Compute and store all planning metrics."""
    return _show_and_check(
        write_report(Warehouse(spark, args.warehouse), _settings(args)),
        "status != 'OK'",
    )


@_register_command(
    "purge",
    _LAKE_OPTION,
    _option("--on", "the date of the run", type=date.fromisoformat, required=True),
    _option(
        "--months", "whole months to keep", type=int, default=upkeep.RETENTION_MONTHS
    ),
)
def _purge(spark: SparkSession, args: Namespace) -> bool:
    """Drop expired partitions from the Bronze tables that contain rider keys."""
    table_names = [*upkeep.RIDER_KEY_TABLES, QUARANTINE_TABLE]
    _show_and_check(
        upkeep.purge(Lake(spark, args.lake), args.on, args.months, table_names)
    )
    print(
        "The expired files stay on storage until the folders that `retired` lists are deleted."
    )
    return True


@_register_command(
    "compact",
    _LAKE_OPTION,
    _option(
        "--target-bytes", "size per file", type=int, default=upkeep.TARGET_FILE_BYTES
    ),
)
def _compact(spark: SparkSession, args: Namespace) -> bool:
    """Compact small files in each day partition of the Bronze tables."""
    lake = Lake(spark, args.lake)
    for name in BRONZE_TABLES:
        print(name)
        partition_stats = upkeep.compact(lake.table(name), args.target_bytes)
        _show_and_check(partition_stats.where("files_after < files_before"))
    return True


@_register_command(
    "retired",
    _LAKE_OPTION,
    _option("--warehouse", "also list this warehouse's earlier builds"),
)
def _list_retired_dirs(spark: SparkSession, args: Namespace) -> bool:
    """List directories that no table references. They are safe to delete when no job is running."""
    folders = Lake(spark, args.lake).retired_folders()
    if args.warehouse:
        folders += Warehouse(spark, args.warehouse).retired_folders()
    for folder in folders:
        print(folder)
    return True


@_register_command(
    "query",
    _option(
        "name", "one of: %(choices)s", choices=list(get_all_queries()), metavar="name"
    ),
    _TABLES_OPTION,
    _option("--to", "a new folder for the whole result as Parquet"),
)
def _query(spark: SparkSession, args: Namespace) -> bool:
    """Run a single query directly against a directory of tables."""
    df = get_all_queries()[args.name](spark, args.tables)
    if args.to:
        df.write.parquet(args.to)
        df = spark.read.parquet(args.to)
    return _show_and_check(df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farehouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    handler, _ = _COMMANDS[args.command]
    try:
        return 0 if handler(get_session(args.master), args) else 1
    except FarehouseError as error:
        print(f"farehouse: {error}", file=sys.stderr)
        return 1 if isinstance(error, DataError) else 2
