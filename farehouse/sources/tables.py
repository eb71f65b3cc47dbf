"""Input table schemas and a reader for tables stored in a folder."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from farehouse.errors import SetupError
from farehouse.session import map_parallel
from farehouse.sources.specs import CATALOG_COLUMNS, FEEDS
from farehouse.storage import files

POINT_TYPE = "struct<station: string, ts: string>"
_LINEAGE_SCHEMA = (
    "_file_hash string, _source_line_number bigint, _source_file string, _batch_id string, "
    "_ingested_at timestamp_ntz"
)


def _build_raw_schema(columns: Iterable[str]) -> str:
    """Build a schema with string data fields, to preserve leading zeros and unparseable values."""
    fields = [
        f"{name} {POINT_TYPE if name.endswith('_point') else 'string'}"
        for name in columns
    ]
    return ", ".join([*fields, _LINEAGE_SCHEMA])


SCHEMAS = {
    **{feed.name: _build_raw_schema(feed.columns) for feed in FEEDS},
    "station_catalog": _build_raw_schema(["operator_code", *CATALOG_COLUMNS]),
    "malformed_lines": _build_raw_schema(["source_name", "raw_line", "reason"]),
    "ingest_log": (
        "run_id string, route string, source_name string, source_file string, file_hash string, "
        "status string, started_at timestamp_ntz, note string"
    ),
    "zones": (
        "zone_id bigint, zone_key string, zone_name string, zone_type string, municipality string"
    ),
    "holidays": "holiday_date date, holiday_name string",
    "source_files": (
        "file_id bigint, source_name string, file_name string, received_at timestamp_ntz, "
        "file_content binary"
    ),
    "topic_messages": (
        "topic string, topic_partition int, msg_offset bigint, sent_at timestamp_ntz, "
        "msg_key binary, msg_value binary, headers array<struct<key: string, value: binary>>"
    ),
}


class Tables(Protocol):
    """Protocol for looking up tables by name, such as in a folder, the lake or a dictionary."""

    def __getitem__(self, name: str) -> DataFrame: ...


def read_tables(
    spark: SparkSession, tables: Tables, names: Collection[str]
) -> dict[str, DataFrame]:
    """Open tables in parallel, which also pins the version of each that will be read."""
    return dict(zip(names, map_parallel(spark, tables.__getitem__, names), strict=True))


class TableFolder:
    """A read-only folder in which each table is stored as ``<name>.parquet``.

    Manually maintained tables, such as zones and holidays, may be ``<name>.csv`` instead. For CSV,
    a header mismatch or a value that cannot be parsed as its declared type fails the job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        path = f"{self._folder}/{name}"
        reader = self.spark.read.schema(SCHEMAS[name])
        if files.exists(self.spark, f"{path}.parquet"):
            return reader.parquet(f"{path}.parquet")
        if files.exists(self.spark, f"{path}.csv"):
            return reader.csv(
                f"{path}.csv",
                header=True,
                escape='"',
                enforceSchema=False,
                mode="FAILFAST",
            )
        raise SetupError(f"the table {name} is missing: expected {path}.parquet")
