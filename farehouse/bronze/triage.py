"""Identify new source files with valid headers and read their data lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from farehouse.functions.columns import alias_columns
from farehouse.operators.frames import union_all
from farehouse.operators.joins import lookup
from farehouse.sources import deliveries
from farehouse.sources.specs import Source
from farehouse.storage.scratch import materialize

OK, SKIPPED, FAILED = "OK", "SKIPPED", "FAILED"
# Deduplication key for delivered files.
CONTENT_KEY = ["source_name", "file_hash"]
# Reasons not to load a file, in order of precedence: cause -> (condition, status, note).
_STATUS_RULES = {
    "unreadable": (
        "file_hash IS NULL",
        FAILED,
        "'the file has gone or may not be read'",
    ),
    "already_loaded": (
        "loaded_by IS NOT NULL",
        SKIPPED,
        "'loaded by run ' || loaded_by",
    ),
    "no_header": (
        "NOT header_ok AND first_line = ''",
        FAILED,
        "'expected ' || declared_header",
    ),
    "wrong_header": ("NOT header_ok", FAILED, "'expected ' || declared_header"),
    "repeated_delivery": (
        "file_id != first_id",
        SKIPPED,
        "'same content as file ' || first_id",
    ),
}


def classify_files(
    files: DataFrame, ingest_log: DataFrame, sources: Sequence[Source]
) -> DataFrame:
    """Assign a ``status`` to each file from ``sources`` based on its content, not its name.

    For any status other than OK, ``cause`` and ``note`` give the reason. ``header_found`` is
    populated for CSV files that are not skipped.
    """
    is_csv = deliveries.value_by_source(sources, lambda source: source.is_csv)
    file_metadata = materialize(
        deliveries.describe_files(deliveries.filter_by_sources(files, sources))
        .withColumn("header_ok", deliveries.has_declared_header(sources))
        .withColumn("first_line", when(is_csv, col("first_line")))
    )
    successful_loads = ingest_log.where(col("status") == OK).select(
        *CONTENT_KEY, "run_id"
    )
    first_id_expr = (
        "min_by(file_id, struct(received_at, file_id)) FILTER (WHERE run_id IS NULL)"
    )
    dedup_lookup = (
        union_all([file_metadata, successful_loads])
        .groupBy(*CONTENT_KEY)
        .agg(*alias_columns(loaded_by="min(run_id)", first_id=first_id_expr))
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN array('{status}', '{cause}', {note})"
        for cause, (condition, status, note) in _STATUS_RULES.items()
    )
    declared_header = deliveries.value_by_source(
        sources, lambda source: ",".join(source.declared_header)
    )
    passthrough_columns = file_metadata.drop(
        "has_bom", "line_count", "first_line", "data_lines", "header_ok"
    ).columns
    return materialize(
        lookup(file_metadata, dedup_lookup, CONTENT_KEY)
        .withColumn("declared_header", declared_header)
        .withColumn(
            "verdict", expr(f"CASE {when_clauses} ELSE array('{OK}', NULL, NULL) END")
        )
        .select(
            *passthrough_columns,
            *alias_columns(
                source_file="file_name",
                route=deliveries.value_by_source(sources, lambda source: source.route),
                status="verdict[0]",
                cause="verdict[1]",
                note="verdict[2]",
                header_found=f"IF(verdict[0] = '{SKIPPED}', NULL, first_line)",
                last_line=f"IF(verdict[0] = '{OK}', line_count, NULL)",
                lines_read=f"IF(verdict[0] = '{OK}', data_lines, 0)",
            ),
        )
    )


def to_load_attempts(classified_files: DataFrame) -> DataFrame:
    """Drop internal columns from the classified files for logging and reporting."""
    return classified_files.drop("file_name", "location", "blocks")


def read_data_lines(
    files: DataFrame,
    selected_files: DataFrame,
    sources: Sequence[Source],
    repartition: bool = True,
) -> DataFrame:
    """Read numbered lines from the ``selected_files`` of ``sources``, excluding CSV headers."""
    files = deliveries.filter_by_sources(files, sources)
    selected_files = deliveries.filter_by_sources(selected_files, sources)
    files_to_read = deliveries.select_files_for_read(
        files, selected_files, [*CONTENT_KEY, "file_name", "received_at"]
    )
    header_line_count = deliveries.value_by_source(
        sources, lambda source: int(source.is_csv)
    )
    return deliveries.read_numbered_lines(files_to_read, repartition).where(
        col("line_number") > header_line_count
    )
