"""Storage for the day-partitioned Bronze tables and their ingest log."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from farehouse.errors import SetupError
from farehouse.functions.times import timestamp_literal, utc_now
from farehouse.operators.frames import union_all
from farehouse.session import map_parallel
from farehouse.sources.specs import (
    CATALOGS,
    FEEDS,
    RAIL,
    SOURCES,
    STREAMING_SOURCES,
    Source,
    load_day,
)
from farehouse.sources.tables import SCHEMAS, Tables
from farehouse.storage.table import Batch, FileSet, Table

MALFORMED_TABLE = "malformed_lines"
DATA_TABLES = (*(feed.name for feed in FEEDS), "station_catalog")
BRONZE_TABLES = (*DATA_TABLES, MALFORMED_TABLE)
# Messages excluded from Bronze for missing origin metadata. Same schema as malformed lines.
QUARANTINE_TABLE = "messages_without_origin"
INGEST_LOG = "ingest_log"
DRIFT_LOG = "unexpected_fields"
BATCH_LOG = "stream_batches"
PURGE_LOG = "purge_log"
DUPLICATE_LINES_TABLE = "repeated_lines"
RESTORE_LOG = "restore_log"

_KAFKA_METADATA_SCHEMA = (
    "topic string, topic_partition int, msg_offset bigint, sent_at timestamp_ntz"
)
_EXTRA_COLUMNS = {
    **{source.name: [_KAFKA_METADATA_SCHEMA] for source in STREAMING_SOURCES},
    RAIL.name: ["raw_line string, unexpected_fields array<string>"],
    MALFORMED_TABLE: [_KAFKA_METADATA_SCHEMA],
}
# Schemas of the audit tables in which jobs log their runs.
_AUDIT_SCHEMAS = {
    INGEST_LOG: (
        f"{SCHEMAS[INGEST_LOG]}, lines_read bigint, rows_written bigint, rows_malformed bigint, "
        "rows_repeated bigint, default_partition_rows bigint, unexpected_values bigint, "
        "finished_at timestamp_ntz, file_id bigint, cause string, header_found string, "
        "last_line bigint, partition_count int, files_written int"
    ),
    DRIFT_LOG: "run_id string, file_hash string, field_name string, record_count bigint",
    BATCH_LOG: (
        "run_id string, stream string, batch bigint, topic string, topic_partition int, "
        "consumed bigint, written bigint, malformed bigint, set_aside bigint, repeated bigint, "
        "default_partition_rows bigint, last_offset bigint"
    ),
    PURGE_LOG: "run_id string, cutoff string, table_name string, partition_day string, rows bigint",
    DUPLICATE_LINES_TABLE: (
        "source_name string, _file_hash string, _source_line_number bigint, copies bigint"
    ),
    RESTORE_LOG: (
        "run_id string, source_name string, file_hash string, rows_restored bigint, "
        "malformed_restored bigint, first_lost_line bigint"
    ),
}
_ORIGIN_INDEX_SCHEMA = "_file_hash string, word bigint, bits bigint, bucket string"


def origin_index_name(source: Source) -> str:
    """Return the name of the consumer's index of lines already ingested from a streaming source."""
    return f"{source.name}_origins"


def _build_bronze_schema(name: str) -> str:
    """Build a Bronze table's DDL schema: data, lineage, route-specific and partition columns."""
    name = MALFORMED_TABLE if name == QUARANTINE_TABLE else name
    partition_ddl = "default_partition boolean, partition_day string"
    return ", ".join([SCHEMAS[name], *_EXTRA_COLUMNS.get(name, []), partition_ddl])


def with_source_name(name: str, df: DataFrame) -> DataFrame:
    """Ensure that rows from the given Bronze table have a ``source_name`` column."""
    if name in (MALFORMED_TABLE, QUARANTINE_TABLE):
        return df
    if name in SOURCES:
        return df.withColumn("source_name", lit(name))
    name_exprs = [
        when(col("operator_code") == c.operator_code, c.name) for c in CATALOGS
    ]
    return df.withColumn("source_name", coalesce(*name_exprs, "operator_code"))


@dataclass(frozen=True)
class Run:
    """A single job run. Its ID is recorded in the lineage and log rows of everything it loads."""

    id: str = field(default_factory=lambda: f"{utc_now():%Y%m%d}-{uuid4().hex[:8]}")
    started_at: datetime = field(default_factory=utc_now)


class Lake:
    """The Bronze layer stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables = {
            name: Table(
                spark,
                f"{self.root}/{name}",
                _build_bronze_schema(name),
                "partition_day",
            )
            for name in (*BRONZE_TABLES, QUARANTINE_TABLE)
        }
        for name, schema in _AUDIT_SCHEMAS.items():
            self._tables[name] = Table(spark, f"{self.root}/{name}", schema)
        for name in map(origin_index_name, STREAMING_SOURCES):
            self._tables[name] = Table(
                spark, f"{self.root}/{name}", _ORIGIN_INDEX_SCHEMA, "bucket"
            )

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table's data and lineage columns for use by downstream layers."""
        if name != MALFORMED_TABLE and not self.table(name).exists():
            raise SetupError(
                f"the Bronze table {name} is missing in {self.root}: load it first"
            )
        return self.table(name).read().select(*StructType.fromDDL(SCHEMAS[name]).names)

    def as_loaded(self) -> dict[str, DataFrame]:
        """Read every Bronze table with all stored columns. Tables never loaded are empty."""
        dfs = map_parallel(
            self.spark, lambda name: self.table(name).read(), BRONZE_TABLES
        )
        return dict(zip(BRONZE_TABLES, dfs, strict=True))

    def lines(self, source: Source) -> DataFrame:
        """Union a source's parsed rows and malformed lines; only the latter have a ``reason``."""
        parsed = with_source_name(source.table, self.table(source.table).read())
        malformed = self.table(MALFORMED_TABLE).read().drop("partition_day")
        return union_all([parsed, malformed]).where(col("source_name") == source.name)

    def table(self, name: str) -> Table:
        """Return the table with the given name."""
        return self._tables[name]

    def retired_folders(self) -> list[str]:
        """List the directories no longer referenced by any table in the lake."""
        return [
            folder
            for table in self._tables.values()
            for folder in table.retired_folders()
        ]

    def register_views(self, prefix: str = "") -> None:
        """Register the current snapshot of each Bronze table and log as a temporary view."""
        for name, table in self._tables.items():
            if table.exists():
                table.read().createOrReplaceTempView(prefix + name)

    def import_tables(self, tables: Tables, names: Iterable[str]) -> None:
        """Seed Bronze tables or the ingest log with externally loaded rows, once per table."""

        def import_table(name: str) -> None:
            table, df = self.table(name), tables[name]
            if name in SOURCES:
                df = df.withColumns(SOURCES[name].day_partition())
            elif table.partition_by:
                df = df.withColumn("partition_day", load_day())
            table.append(df, Batch("import"))

        map_parallel(self.spark, import_table, names)

    def record(self, run: Run, attempts: DataFrame) -> None:
        """Log load attempts. A file is considered loaded as soon as its OK row is logged."""
        audit_columns = {
            "run_id": lit(run.id),
            "started_at": timestamp_literal(run.started_at),
            "finished_at": timestamp_literal(utc_now()),
        }
        self.table(INGEST_LOG).append(attempts.withColumns(audit_columns))
        self.table(INGEST_LOG).merge_appends()

    def replace_matching(self, name: str, keys: DataFrame, *new_files: FileSet) -> None:
        """Atomically delete the rows that match ``keys`` and add the new files.

        Only partitions containing matching rows are rewritten, and their other rows are preserved.
        """
        table = self.table(name)

        def join_keys(file_set: FileSet, how: str) -> DataFrame:
            return with_source_name(name, table.read_files(file_set)).join(
                keys, keys.columns, how
            )

        stale_files = table.current()
        if stale_files.folders:
            partitions = (
                join_keys(stale_files, "left_semi")
                .select("partition_day")
                .distinct()
                .collect()
            )
            stale_files = stale_files.only(row.partition_day for row in partitions)
        if stale_files.folders:
            new_files = (
                *new_files,
                table.write_files(join_keys(stale_files, "left_anti")),
            )
        table.commit(
            *new_files, replacing=stale_files, batch=table.next_batch("replacements")
        )
