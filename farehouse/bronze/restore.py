"""Restore lines that have gone missing from committed loads.

The loader skips files already logged as loaded, so it cannot repair them. This job checks the
tables instead of the log, and rereads only the files whose stored line numbers have gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit

from farehouse.bronze.audit import stored_origins
from farehouse.bronze.lake import INGEST_LOG, MALFORMED_TABLE, RESTORE_LOG, Lake, Run
from farehouse.bronze.load import parse_lines
from farehouse.bronze.triage import CONTENT_KEY, OK, read_data_lines
from farehouse.bronze.writing import write_parsed
from farehouse.functions.columns import alias_columns
from farehouse.operators.counting import count_distinct_numbers
from farehouse.operators.duplicates import deduplicate_by_key
from farehouse.operators.frames import create_literal_table, require_empty, union_all
from farehouse.operators.joins import semi_join, lookup
from farehouse.session import map_parallel
from farehouse.sources import deliveries
from farehouse.sources.specs import SOURCES, Source
from farehouse.storage.scratch import materialize

_RESTORED_COUNTS_SCHEMA = (
    "source_name string, file_hash string, rows_restored bigint, malformed_restored bigint, "
    "first_lost_line bigint"
)
_STORED_COUNT_COLUMNS = ["bronze_rows", "malformed_rows", "lines_present"]


def restore_missing_lines(
    lake: Lake,
    files: DataFrame,
    sources: Sequence[Source] = tuple(SOURCES.values()),
    run: Run | None = None,
) -> DataFrame:
    """Append all missing data lines of committed files and return a report row per committed file.

    Restored lines use the timestamp of the file's first committed load. Existing rows are never
    modified, and files without a committed load are skipped. Reruns are idempotent, even after a
    crash.
    """
    run = run or Run()
    counts_before = materialize(
        _with_stored_counts(_get_committed_files(lake, files, sources), lake, sources)
    )
    incomplete_files = counts_before.where("lines_present < data_lines")
    source_names = {
        name for (name,) in incomplete_files.select("source_name").distinct().collect()
    }

    def restore(table_name: str) -> DataFrame:
        table_sources = [source for source in sources if source.table == table_name]
        return _restore_table(lake, files, incomplete_files, table_sources, run)

    table_names = sorted({SOURCES[name].table for name in source_names})
    restored_counts = [
        create_literal_table(lake.spark, [], _RESTORED_COUNTS_SCHEMA),
        *map_parallel(lake.spark, restore, table_names),
    ]
    baseline = counts_before.withColumn(
        "rows_before", expr("bronze_rows + malformed_rows")
    )
    report = materialize(
        _with_stored_counts(baseline.drop(*_STORED_COUNT_COLUMNS), lake, sources)
        .join(union_all(restored_counts), CONTENT_KEY, "left")
        .fillna(0, ["rows_restored", "malformed_restored"])
    )
    restored_files = report.where("first_lost_line IS NOT NULL").select(
        *restored_counts[0].columns
    )
    lake.table(RESTORE_LOG).append(restored_files.withColumn("run_id", lit(run.id)))
    has_count_mismatch = "bronze_rows + malformed_rows != rows_before + rows_restored + malformed_restored"
    require_empty(
        report.where(f"lines_present < data_lines OR {has_count_mismatch}"),
        "after restoring, a line is still missing or was stored twice",
    )
    return report.selectExpr(
        *CONTENT_KEY,
        "loaded_at",
        "data_lines AS source_lines",
        "rows_restored",
        "malformed_restored",
        "first_lost_line",
        "bronze_rows AS bronze_after",
        "malformed_rows AS malformed_after",
    )


def _get_committed_files(
    lake: Lake, files: DataFrame, sources: Sequence[Source]
) -> DataFrame:
    """Return the earliest delivery per content key logged as loaded, with its first load time."""
    successful_loads = lake.table(INGEST_LOG).read().where(col("status") == OK)
    first_loads = successful_loads.groupBy(*CONTENT_KEY).agg(
        F.min("started_at").alias("loaded_at")
    )
    file_metadata = deliveries.describe_files(
        deliveries.filter_by_sources(files, sources)
    ).drop("first_line")
    unique_files = deduplicate_by_key(
        file_metadata, CONTENT_KEY, ["received_at", "file_id"]
    )
    return materialize(unique_files.join(first_loads, CONTENT_KEY))


def _read_stored_lines(lake: Lake, sources: Sequence[Source]) -> DataFrame:
    table_names = dict.fromkeys(
        [*(source.table for source in sources), MALFORMED_TABLE]
    )
    origins = stored_origins(
        {name: lake.table(name).read() for name in table_names}, table_names
    )
    return origins.toDF(*CONTENT_KEY, "line_number", "is_parsed")


def _with_stored_counts(
    committed_files: DataFrame, lake: Lake, sources: Sequence[Source]
) -> DataFrame:
    """Add per-file counts of parsed rows, malformed rows and distinct data lines in Bronze."""
    line_bounds = committed_files.select(*CONTENT_KEY, "line_count", "data_lines")
    is_data_line = "line_number BETWEEN line_count - data_lines + 1 AND line_count"
    lines = (
        lookup(_read_stored_lines(lake, sources), line_bounds, CONTENT_KEY)
        .where("line_count IS NOT NULL")
        .withColumn("line_number", expr(f"IF({is_data_line}, line_number, NULL)"))
    )
    counts = count_distinct_numbers(
        lines,
        CONTENT_KEY,
        "line_number",
        bronze_rows=count_if("is_parsed"),
        strays=count_if(isnull("line_number")),
    ).selectExpr(
        *CONTENT_KEY,
        "bronze_rows",
        "row_count - bronze_rows AS malformed_rows",
        "distinct_count - int(strays > 0) AS lines_present",
    )
    return committed_files.join(counts, CONTENT_KEY, "left").fillna(
        0, _STORED_COUNT_COLUMNS
    )


def _restore_table(
    lake: Lake,
    files: DataFrame,
    incomplete_files: DataFrame,
    sources: Sequence[Source],
    run: Run,
) -> DataFrame:
    """Write the missing lines for one table's sources and return the restored counts per file."""
    existing_lines = semi_join(
        _read_stored_lines(lake, sources), incomplete_files.select(*CONTENT_KEY)
    )
    files_to_reload = incomplete_files.withColumn("received_at", col("loaded_at"))
    source_lines = read_data_lines(files, files_to_reload, sources)
    missing_lines = source_lines.join(
        existing_lines, [*CONTENT_KEY, "line_number"], "left_anti"
    )
    write_result = write_parsed(
        lake, sources[0], parse_lines(missing_lines, sources, run), rebalance=False
    )
    counts = materialize(
        write_result.lines.groupBy(
            "source_name", col("_file_hash").alias("file_hash")
        ).agg(
            *alias_columns(
                rows_restored="count_if(reason IS NULL)",
                malformed_restored="count(reason)",
                first_lost_line="min(_source_line_number)",
            )
        )
    )
    table = lake.table(sources[0].table)
    batch = table.next_batch(f"restore {sources[0].table}")
    table.commit(write_result.parsed_files, batch=batch)
    lake.table(MALFORMED_TABLE).append(write_result.malformed, batch)
    table.discard(write_result.side_files)
    return counts
