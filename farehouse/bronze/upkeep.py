"""Lake maintenance: small-file compaction and data retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, count_if, lit, pmod, when, xxhash64

from farehouse.bronze.lake import MALFORMED_TABLE, PURGE_LOG, Lake, Run
from farehouse.functions.columns import alias_columns, total
from farehouse.operators.frames import create_literal_table, union_all
from farehouse.operators.joins import lookup_dimension
from farehouse.session import map_parallel
from farehouse.sources.specs import FEEDS
from farehouse.storage.scratch import materialize
from farehouse.storage.table import FileSet, Table

RETENTION_MONTHS = 13
TARGET_FILE_BYTES = 256 << 20
# Tables that contain raw rider keys.
RIDER_KEY_TABLES = (*(feed.name for feed in FEEDS), MALFORMED_TABLE)

_PARTITION_STATS_SCHEMA = "partition_day string, rows bigint, files int, bytes bigint"


def _get_partition_stats(table: Table, file_set: FileSet) -> DataFrame:
    """Return the row count, file count and size in bytes of each day partition."""
    if not file_set.folders:
        return create_literal_table(table.spark, [], _PARTITION_STATS_SCHEMA)
    return (
        table.read_files(file_set)
        .groupBy("partition_day", "_metadata.file_path", "_metadata.file_size")
        .count()
        .groupBy("partition_day")
        .agg(
            *alias_columns(
                rows="sum(count)", files="int(count(*))", bytes="sum(file_size)"
            )
        )
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact partitions with too many files for their size and return stats for all partitions.

    The files are replaced in one atomic commit, so an interruption leaves the data unchanged.
    """
    current_files = table.current()
    target_file_count = ceil(col("bytes") / target_bytes)
    stats_before = materialize(
        _get_partition_stats(table, current_files).withColumn(
            "wanted", target_file_count
        )
    )
    fragmented_partitions = stats_before.where("files > wanted").select(
        "partition_day", "wanted"
    )
    # Collects at most one row per day partition.
    target_files_by_day = dict(fragmented_partitions.collect())
    if target_files_by_day:
        files_to_compact = current_files.only(target_files_by_day)
        df = table.read_files(files_to_compact)
        file_bucket = pmod(xxhash64(*df.columns), col("wanted"))
        repartitioned = (
            lookup_dimension(df, fragmented_partitions, ["partition_day"])
            .repartition(
                sum(target_files_by_day.values()), "partition_day", file_bucket
            )
            .drop("wanted")
        )
        table.commit(
            table.write_files(repartitioned, rebalance=False),
            replacing=files_to_compact,
        )
        table.sweep()
    stats_after = _get_partition_stats(table, table.current()).toDF(
        "partition_day", "rows_after", "files_after", "_"
    )
    return stats_before.join(stats_after, "partition_day", "full").selectExpr(
        "partition_day",
        "rows AS rows_before",
        "rows_after",
        "files AS files_before",
        "files_after",
    )


def get_retention_cutoff(run_date: date, months: int = RETENTION_MONTHS) -> date:
    """Return the oldest date to retain: the first of the month ``months`` before ``run_date``."""
    year, month_index = divmod(run_date.year * 12 + run_date.month - 1 - months, 12)
    return date(year, month_index + 1, 1)


def _count_rows_per_day(lake: Lake, names: Sequence[str]) -> DataFrame:
    def read_partition_days(name: str) -> DataFrame:
        return (
            lake.table(name)
            .read()
            .select(lit(name).alias("table_name"), "partition_day")
        )

    df = union_all(map_parallel(lake.spark, read_partition_days, names))
    return df.groupBy("table_name", "partition_day").agg(count("*").alias("rows"))


def purge(
    lake: Lake,
    run_date: date,
    months: int = RETENTION_MONTHS,
    names: Sequence[str] = RIDER_KEY_TABLES,
    run: Run | None = None,
) -> DataFrame:
    """Drop partitions older than the retention cutoff and return a summary per table.

    Retained rows are not rewritten. Expired files written by this run are deleted. Those from
    earlier runs are removed from the table immediately, and are listed by
    ``Table.retired_folders`` for the storage owner to delete.
    """
    cutoff = get_retention_cutoff(run_date, months).isoformat()

    def drop_expired_partitions(name: str) -> None:
        table = lake.table(name)
        expired_days = [day for day in table.partitions() if day < cutoff]
        if expired_days:
            table.commit(replacing=table.current(expired_days))
            table.sweep()

    counts_before = materialize(_count_rows_per_day(lake, names))
    is_expired = col("partition_day") < cutoff
    audit_columns = {"run_id": lit((run or Run()).id), "cutoff": lit(cutoff)}
    lake.table(PURGE_LOG).append(
        counts_before.where(is_expired).withColumns(audit_columns)
    )
    map_parallel(lake.spark, drop_expired_partitions, names)

    counts_after = _count_rows_per_day(lake, names).toDF(
        "table_name", "kept_day", "kept_rows"
    )
    all_tables = create_literal_table(
        lake.spark, [[name] for name in names], "table_name string"
    )
    return (
        union_all([all_tables, counts_before, counts_after])
        .groupBy("table_name")
        .agg(
            *alias_columns(
                rows_before=total("rows"),
                rows_purged=total(when(is_expired, col("rows"))),
                days_purged=count_if(is_expired),
                rows_kept=total("kept_rows"),
                oldest_kept_day="min(kept_day)",
            )
        )
    )
