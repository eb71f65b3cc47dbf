"""Small helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.errors import DataError
from farehouse.functions.columns import Expression, alias_columns


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with a size known to the query planner."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_computed_columns(rows: DataFrame, **expressions: Expression) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    With ``withColumns``, the optimizer inlines an expression into every filter that references its
    column. A generator blocks that predicate pushdown, and a single-element one is nearly free.
    """
    return rows.select("*", inline(array(struct(*alias_columns(**expressions)))))


def get_unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``DataError`` on any violation. Rows are not shown, as they may contain rider keys."""
    if not violations.isEmpty():
        raise DataError(message)
