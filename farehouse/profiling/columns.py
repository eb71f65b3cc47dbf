"""Profile raw column values. Each table is unpivoted and profiled in a single pass."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import StructType

from farehouse.functions import parsing
from farehouse.functions.columns import alias_columns, percent, total
from farehouse.functions.keys import KEY_FORMATS
from farehouse.functions.zones import zone_key
from farehouse.operators.frames import create_literal_table, union_all
from farehouse.operators.ranking import get_top_n_per_group
from farehouse.sources.specs import LINEAGE_COLUMNS
from farehouse.sources.tables import Tables

# Sentinel strings that source systems export in place of a missing value.
NULL_PLACEHOLDERS = ("NULL", "null", "None", "N/A", "NA", "nan", "NaN", "-", "--", "?")
# Regexes for inferring a column's semantic role from its name.
ROLE_PATTERNS = {
    "time": r"fecha|hora|time|date|(^|[._])ts$",
    "rider_key": r"tarjeta|card|user",
    "money": r"monto|tarifa|fare|amount",
    "zone": r"zona|zone|district",
}

_COLUMN_KEY = ("source_name", "column_name")


def get_data_columns(df: DataFrame) -> list[str]:
    """Return non-lineage column names, flattening structs into paths like ``entry_point.ts``."""
    column_names = []
    for field in df.schema:
        if isinstance(field.dataType, StructType):
            column_names += [
                f"{field.name}.{nested_name}" for nested_name in field.dataType.names
            ]
        elif field.name not in LINEAGE_COLUMNS:
            column_names.append(field.name)
    return column_names


def _unpivot_table(name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    aliased = [col(column).alias(column) for column in columns]
    return df.unpivot(lit(name).alias("source_name"), aliased, "column_name", "value")


def unpivot_tables(tables: Tables, names: Iterable[str]) -> DataFrame:
    """Unpivot the tables' data columns into ``source_name``, ``column_name`` and ``value``."""
    dfs = {name: tables[name] for name in names}
    return union_all(
        _unpivot_table(name, df, get_data_columns(df)) for name, df in dfs.items()
    )


def _count_values(unpivoted: DataFrame, *extra_keys: str) -> DataFrame:
    return unpivoted.groupBy(*_COLUMN_KEY, *extra_keys, "value").agg(
        count("*").alias("n")
    )


def _count_rows_where(condition: Column) -> Column:
    return total(when(condition, col("n")))


def profile_columns(tables: Tables, names: Sequence[str]) -> DataFrame:
    """Count nulls, sentinels and distinct values per column, and infer each column's type.

    ``leading_zero_values`` counts the values that would lose leading zeros under numeric type
    inference. Regexes are evaluated once per distinct value, not once per row.
    """
    value_counts = _count_values(unpivot_tables(tables, names))
    all_columns = create_literal_table(
        value_counts.sparkSession,
        [(name, column) for name in names for column in get_data_columns(tables[name])],
        "source_name string, column_name string",
    )
    trimmed = trim("value")
    null_count = _count_rows_where(col("value").isNull())
    profile = (
        union_all([value_counts, all_columns])
        .groupBy(*_COLUMN_KEY)
        .agg(
            *alias_columns(
                row_count=total("n"),
                null_count=null_count,
                null_pct=percent(null_count, total("n")),
                sentinel_count=_count_rows_where(col("value").isin(*NULL_PLACEHOLDERS)),
                distinct_values="count(value)",
                is_unique=count("value") == total("n"),
                integer_values=_count_rows_where(
                    parsing.matches(trimmed, "[+-]?[0-9]++")
                ),
                numeric_values=_count_rows_where(
                    parsing.matches(trimmed, parsing.NUMBER_PATTERN)
                ),
                leading_zero_values=_count_rows_where(
                    parsing.matches(trimmed, "0[0-9]++")
                ),
            )
        )
    )
    exceeds_threshold = "* 100 > (row_count - null_count) * 99"
    inferred_type = (
        f"CASE WHEN integer_values {exceeds_threshold} THEN 'integer' "
        f"WHEN numeric_values {exceeds_threshold} THEN 'number' ELSE 'text' END"
    )
    return profile.withColumn("inferred_type", expr(inferred_type))


def profile_value_patterns(
    tables: Tables, names: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return each column's most common patterns, masking ASCII digits as 9 and letters as A."""
    pattern = regexp_replace(regexp_replace("value", "[0-8]", "9"), "[B-Za-z]", "A")
    pattern_counts = (
        unpivot_tables(tables, names)
        .where("value IS NOT NULL")
        .groupBy(*_COLUMN_KEY, pattern.alias("shape"))
        .agg(count("*").alias("value_count"))
    )
    return get_top_n_per_group(
        pattern_counts, _COLUMN_KEY, [desc("value_count"), "shape"], top_n
    ).select(*_COLUMN_KEY, "place", "shape", "value_count")


def list_domain_values(
    tables: Tables, names: Sequence[str], max_cardinality: int = 20
) -> DataFrame:
    """Count each value in columns with at most ``max_cardinality`` values, including null."""
    unpivoted = unpivot_tables(tables, names)
    # Prefilter on an approximate distinct count with a wide margin, so IDs and timestamps are never
    # shuffled. The result has at most one row per column, so it is safe to broadcast.
    candidates = (
        unpivoted.groupBy(*_COLUMN_KEY)
        .agg(approx_count_distinct("value").alias("estimate"))
        .where(col("estimate") <= 2 * max_cardinality + 10)
    )
    value_counts = _count_values(
        unpivoted.join(broadcast(candidates), list(_COLUMN_KEY), "left_semi")
    )
    return (
        value_counts.withColumn(
            "size", count("*").over(Window.partitionBy(*_COLUMN_KEY))
        )
        .where(col("size") <= max_cardinality)
        .select(*_COLUMN_KEY, *alias_columns(raw_value="value", value_count="n"))
    )


def infer_column_roles(tables: Tables, names: Sequence[str]) -> DataFrame:
    """Infer each column's role from its name and report how well its values conform to that role.

    A value is a valid ``time`` if it is a date, time of day or timestamp in one of the feed
    formats, a valid ``rider_key`` if it matches any operator's format, valid ``money`` if it is
    numeric, and a valid ``zone`` if it is a numbered zone or a place name. ``detail_count`` counts
    the valid values that have a time component, decimal places or a zone number.
    """
    role_values = _unpivot_by_role(tables, names)
    medians = (
        role_values.where("role = 'money'")
        .groupBy(*_COLUMN_KEY, "role")
        .agg(
            percentile_approx(parsing.readable_double("value"), 0.5).alias(
                "median_amount"
            )
        )
    )
    return _measure_role_conformity(role_values).join(
        medians, [*_COLUMN_KEY, "role"], "left"
    )


def _unpivot_by_role(tables: Tables, names: Sequence[str]) -> DataFrame:
    role_dfs = []
    for name in names:
        df = tables[name]
        for role, pattern in ROLE_PATTERNS.items():
            columns = [
                c for c in get_data_columns(df) if re.search(pattern, c, re.IGNORECASE)
            ]
            if columns:
                role_dfs.append(
                    _unpivot_table(name, df, columns).withColumn("role", lit(role))
                )
    return union_all(role_dfs)


def _measure_role_conformity(role_values: DataFrame) -> DataFrame:
    role, trimmed = col("role"), trim("value")
    timestamp = parsing.parse_timestamp("value", suffix="Z?")
    date = parsing.parse_slash_date("value").cast("timestamp_ntz")
    value_counts = _count_values(role_values, "role").withColumns(
        {
            "moment": when(role == "time", coalesce(timestamp, date)),
            "number": when(role == "money", parsing.readable_double("value")),
            "zone": when(role == "zone", zone_key("value")),
        }
    )
    is_valid = (
        when(
            role == "time", coalesce("moment", parsing.parse_time("value")).isNotNull()
        )
        .when(
            role == "rider_key",
            parsing.matches(trimmed, "|".join(KEY_FORMATS.values())),
        )
        .when(role == "money", col("number").isNotNull())
        .otherwise(parsing.matches("zone", r"zona [0-9]{1,2}|\p{L}[\p{L} .'-]*+"))
    )
    has_detail = expr(
        "CASE role WHEN 'time' THEN value LIKE '%:%' WHEN 'money' THEN value LIKE '%.%' "
        "WHEN 'zone' THEN zone RLIKE '^zona [0-9]' END"
    )
    non_null_count = _count_rows_where(col("value").isNotNull())
    return value_counts.groupBy(*_COLUMN_KEY, "role").agg(
        *alias_columns(
            value_count=non_null_count,
            distinct_values="count(value)",
            misfit_count=non_null_count - _count_rows_where(is_valid),
            fit_pct=percent(_count_rows_where(is_valid), non_null_count),
            detail_count=_count_rows_where(is_valid & has_detail),
            min_length="min(length(value))",
            max_length="max(length(value))",
            earliest="min(moment)",
            latest="max(moment)",
            min_amount="min(number)",
            max_amount="max(number)",
        )
    )
