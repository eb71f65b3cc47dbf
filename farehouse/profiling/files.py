"""Profile source files before ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode_outer,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    replace,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farehouse.functions.columns import alias_columns, percent
from farehouse.functions.csv import split_csv_line
from farehouse.sources import deliveries, json_records
from farehouse.sources.specs import RAIL
from farehouse.storage.scratch import materialize

# Candidate delimiters, in order of preference.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}


def _detect_delimiter(line_column: str) -> Column:
    """Return the name of the line's most frequent delimiter, breaking ties by preference."""
    candidates = [
        alias_columns(
            left=length(replace(line_column, lit(delimiter))),
            rank=lit(rank),
            name=lit(name),
        )
        for rank, (name, delimiter) in enumerate(DELIMITERS.items())
    ]
    return least(*map(struct, candidates))["name"]


def _count_fields(line_column: str) -> Column:
    """Count the line's fields using the file's ``delimiter_name``, or return null if it is null."""
    field_count = when(isnull("delimiter_name"), None).when(col(line_column) == "", 0)
    for name, delimiter in DELIMITERS.items():
        field_count = field_count.when(
            col("delimiter_name") == name, size(split_csv_line(line_column, delimiter))
        )
    return field_count


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Report each file's size, hash, encoding, line count, delimiter and field count mismatches."""
    is_csv = (col("source_name") != RAIL.name) & (col("line_count") > 0)
    file_metadata = materialize(
        deliveries.describe_files(files)
        .withColumn("delimiter_name", when(is_csv, _detect_delimiter("first_line")))
        .withColumn("header_fields", _count_fields("first_line"))
        .drop("first_line")
    )
    contents = files.select("file_id", "file_content").join(
        file_metadata.select("file_id", "delimiter_name", "header_fields"), "file_id"
    )
    malformed_counts = (
        deliveries.read_numbered_lines(contents, as_bytes=True)
        .groupBy("file_id")
        .agg(
            *alias_columns(
                garbled="count_if(NOT is_valid_utf8(string(encode(line, 'ISO-8859-1'))))",
                misshapen=count_if(_count_fields("line") != col("header_fields")),
            )
        )
    )
    return file_metadata.join(malformed_counts, "file_id", "left").selectExpr(
        "file_id",
        "source_name",
        "size_bytes",
        "file_hash",
        "has_bom",
        "line_count",
        "coalesce(garbled, 0) AS non_utf8_lines",
        "delimiter_name",
        "header_fields",
        "nvl2(delimiter_name, misshapen, NULL) AS wrong_width_lines",
    )


def _read_rail_lines(files: DataFrame) -> DataFrame:
    contents = deliveries.filter_by_sources(files, [RAIL]).select(
        "file_id", "received_at", "file_content"
    )
    return deliveries.read_numbered_lines(contents)


def profile_json_paths(files: DataFrame) -> DataFrame:
    """Report each rail JSON path's frequency, value types and whether the schema declares it."""
    partial_counts = (
        _read_rail_lines(files)
        .select("line")
        .mapInArrow(
            json_records.count_paths, from_arrow_schema(json_records.PATH_COUNTS_SCHEMA)
        )
    )
    path_stats = materialize(
        partial_counts.groupBy("json_path").agg(
            *alias_columns(
                value_count="sum(values)",
                record_count="sum(records)",
                value_types="array_join(sort_array(collect_set(value_type)), ',')",
            )
        )
    )
    total_records = (
        path_stats.where("json_path IS NULL").agg(F.sum("record_count")).scalar()
    )
    trip_points = json_records.TRIP_POINTS
    point_fields = json_records.POINT_VALUES
    expected_paths = [
        *json_records.TRIP_VALUES,
        *trip_points,
        *(f"{point}.{field}" for point in trip_points for field in point_fields),
    ]
    return path_stats.where("json_path IS NOT NULL").select(
        "json_path",
        "value_count",
        "record_count",
        percent("record_count", total_records).alias("presence_pct"),
        "value_types",
        regexp_count("json_path", lit("[.]")).alias("depth"),
        col("json_path").isin(expected_paths).alias("is_expected"),
    )


def detect_json_schema_drift(files: DataFrame) -> DataFrame:
    """Report rail fields missing from the Bronze schema, with first and last received times."""
    return (
        deliveries.parse_json_lines(_read_rail_lines(files))
        .select(
            "file_id",
            "received_at",
            explode_outer("unexpected_fields").alias("field_name"),
        )
        .dropna()
        .groupBy("field_name")
        .agg(
            *alias_columns(
                record_count="count(*)",
                file_count="count(DISTINCT file_id)",
                first_received="min(received_at)",
                last_received="max(received_at)",
            )
        )
    )
