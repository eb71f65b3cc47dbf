"""Helpers for writing, reading and comparing small test tables."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.queries import sql
from farehouse.sources.specs import SOURCES
from farehouse.sources.tables import SCHEMAS

# Fake secret, used only in tests.
SECRET = "a-secret-only-for-tests"
LOADED_AT = datetime(2025, 7, 1)


def _to_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_input_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_input_tables(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def make_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from records using an input table's schema. Missing fields are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, records), StructType.fromDDL(SCHEMAS[table_name])
    )


def make_lineage(
    line: int, file_hash: str = "f1", loaded_at: datetime = LOADED_AT
) -> dict:
    return {
        "_file_hash": file_hash,
        "_source_line_number": line,
        "_source_file": f"{file_hash[:8]}.csv",
        "_batch_id": "earlier-run",
        "_ingested_at": loaded_at,
    }


def make_feed_rows(source_name: str, *values: tuple, **lineage_kwargs) -> list[dict]:
    """Build a feed's Bronze rows from data column values, with lineage for consecutive lines of one file."""
    columns = SOURCES[source_name].columns
    return [
        {**dict(zip(columns, row, strict=True)), **make_lineage(line, **lineage_kwargs)}
        for line, row in enumerate(values, start=2)
    ]


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_order)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def run_sql(folder: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql.build_statement(query_name, SECRET)))


def _order(values: Iterable) -> tuple:
    """Return a sort key that compares floats last, so rounding errors cannot reorder rows."""
    floats_last = sorted(values, key=lambda value: isinstance(value, float))
    return tuple(
        (value is not None, type(value).__name__, value) for value in floats_last
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in value and type, ignoring row order and floating-point rounding."""
    assert len(actual) == len(expected)

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: _order(row[name] for name in sorted(row)))

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            assert type(actual_row[name]) is type(value), (
                name,
                actual_row,
                expected_row,
            )
            if isinstance(value, float):
                assert math.isclose(actual_row[name], value, abs_tol=1e-9), (
                    name,
                    actual_row,
                    expected_row,
                )
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)
