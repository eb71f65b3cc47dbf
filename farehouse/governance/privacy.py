"""Detection of raw rider keys in tables that should be pseudonymized."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, lit, when

from farehouse.functions.columns import alias_columns, total
from farehouse.functions.keys import KEY_FORMATS
from farehouse.functions.parsing import matches
from farehouse.operators.frames import create_literal_table, union_all
from farehouse.sources.tables import Tables

# Columns that hold raw rider keys and card numbers.
KEY_COLUMNS = (
    "tarjeta",
    "num_tarjeta",
    "user_hash",
    "card",
    "rider_key",
    "raw_key",
    "card_number",
)


def raw_key_scan(
    tables: Tables, public: Iterable[str], restricted: Iterable[str] = ()
) -> DataFrame:
    """Scan the tables in full for raw key columns and for strings that match a key format.

    A public table passes only if it has neither. Restricted tables always pass and serve as a
    positive control for the scan. Matched values are never returned.
    """
    restricted_by_table = {
        **dict.fromkeys(public, False),
        **dict.fromkeys(restricted, True),
    }
    key_pattern = "|".join(KEY_FORMATS.values())
    table_metadata, scans = [], []
    for name, is_restricted in restricted_by_table.items():
        table = tables[name]
        key_columns = sorted(
            column for column in table.columns if column.lower() in KEY_COLUMNS
        )
        string_columns = [
            column
            for column, dtype in table.drop(*key_columns).dtypes
            if dtype == "string"
        ]
        match_exprs = [
            when(matches(f"`{column}`", key_pattern), column)
            for column in string_columns
        ]
        table_metadata.append((name, is_restricted, ",".join(key_columns)))
        scans.append(
            table.select(
                *alias_columns(table_name=lit(name), hits=concat_ws(",", *match_exprs))
            )
        )

    match_counts = (
        union_all(scans)
        .groupBy("table_name", "hits")
        .count()
        .withColumn("hits", expr("array_remove(split(hits, ','), '')"))
    )
    schema = "table_name string, restricted boolean, named_columns string"
    return (
        create_literal_table(match_counts.sparkSession, table_metadata, schema)
        .join(match_counts, "table_name", "left")
        .groupBy("table_name", "restricted")
        .agg(
            *alias_columns(
                rows_scanned=total("count"),
                named_columns="min(named_columns)",
                matching_columns=(
                    "array_join(sort_array(array_distinct(flatten(collect_set(hits)))), ',')"
                ),
                matching_values=total("count * array_size(hits)"),
            )
        )
        .withColumn(
            "passed", expr("restricted OR named_columns = '' AND matching_values = 0")
        )
    )
