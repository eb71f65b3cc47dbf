"""Warehouse storage layout: one directory per layer, containing one table per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.models import MODELS, SILVER
from farehouse.storage import files
from farehouse.storage.csv_folder import CsvFolder
from farehouse.storage.table import Table

# Parquet options for event tables: delta-encode timestamps and line numbers, and store hashes
# separately from their lengths. Hashes have no repeating patterns, so the fastest zstd level also
# compresses them best.
_EVENT_ENCODING = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#ts_local": "false",
    "parquet.enable.dictionary#_source_line_number": "false",
    "parquet.compression.codec.zstd.level": "1",
}


class Warehouse:
    """Provide access by name to the tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables = {
            model.name: Table(
                spark,
                f"{self.root}/{model.layer}/{model.name}",
                partition_by=model.partition_by,
                is_bulk=model.partition_by is not None,
                options=_EVENT_ENCODING if model.partition_by else None,
            )
            for model in MODELS.values()
            if not model.is_view
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name].read()

    def table(self, name: str) -> Table:
        """Return the table that stores a model."""
        return self._tables[name]

    def key_catalog(self, operator_code: str) -> Table:
        """Return an operator's rider key catalog, stored in Silver because the keys are raw."""
        return Table(
            self.spark, f"{self.root}/{SILVER}/rider_keys_{operator_code.lower()}"
        )

    def report(self, name: str) -> Table:
        """Return a report table, stored under ``reports`` alongside the layer directories."""
        return Table(self.spark, f"{self.root}/reports/{name}")

    def reconciliation_report(self) -> CsvFolder:
        """Return the CSV report that reconciles the source files with Bronze."""
        return CsvFolder(self.spark, f"{self.root}/reports", "source_reconciliation")

    def retired_folders(self) -> list[str]:
        """List the superseded directories of all tables, including key catalogs and reports."""
        retired, pending = [], [self.root]
        while pending:
            folder = pending.pop()
            subfolders = files.list_folder(self.spark, folder, only_folders=True)
            if "_commits" in subfolders:
                retired += Table(self.spark, folder).retired_folders()
            else:
                pending += [f"{folder}/{name}" for name in subfolders]
        return sorted(retired)

    def register_views(self) -> None:
        """Register each existing table as a temporary view for use in ``spark.sql``."""
        for name, table in self._tables.items():
            if table.exists():
                table.read().createOrReplaceTempView(name)
