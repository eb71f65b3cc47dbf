"""Rebuild streamed Bronze tables and simulate crash recovery."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from farehouse.bronze.audit import repeated_origins
from farehouse.bronze.lake import MALFORMED_TABLE, DUPLICATE_LINES_TABLE, Lake
from farehouse.functions.columns import alias_columns
from farehouse.operators.frames import require_empty, union_all
from farehouse.session import map_parallel, run_concurrently
from farehouse.sources.deliveries import filter_by_sources
from farehouse.sources.specs import Source
from farehouse.storage.scratch import materialize
from farehouse.storage.table import Batch
from farehouse.streaming.consumer import LACKS_ORIGIN, Consumer, reset
from farehouse.streaming.job import StreamJob


class RehearsedCrash(Exception):
    """The failure injected by ``run_with_crash``."""


def count_duplicates(lake: Lake, sources: Sequence[Source]) -> DataFrame:
    """Count rows and duplicates per feed and file. Rows without lineage get file hash ''."""
    lineage_columns = alias_columns(
        topic="source_name",
        file_hash=f"IF({LACKS_ORIGIN}, '', _file_hash)",
        line=f"IF({LACKS_ORIGIN}, NULL, _source_line_number)",
    )
    return (
        union_all(lake.lines(source) for source in sources)
        .groupBy(*lineage_columns)
        .agg(*alias_columns(copies="count(*)", broken="count(reason)"))
        .groupBy("topic", "file_hash")
        .agg(
            *alias_columns(
                bronze_rows="sum(copies - broken)",
                malformed_rows="sum(broken)",
                duplicated_lines="count_if(line IS NOT NULL AND copies > 1)",
                technical_duplicates="sum(IF(line IS NULL, 0, copies - 1))",
            )
        )
    )


def rebuild_from_streams(
    lake: Lake, streams: Mapping[Source, DataFrame], loaded_at: datetime | None = None
) -> DataFrame:
    """Reset the feeds' data and progress, then replay their streams from the beginning.

    Returns, per feed and file, the row and duplicate counts before the rebuild and the row counts
    after it. Each line that was stored more than once is listed in the lake's ``repeated_lines``.
    """
    sources = list(streams)
    duplicates_df = repeated_origins(
        lake.as_loaded(), [*(source.name for source in sources), MALFORMED_TABLE]
    )
    before_df, _ = run_concurrently(
        lake.spark,
        lambda: materialize(count_duplicates(lake, sources)),
        lambda: lake.table(DUPLICATE_LINES_TABLE).replace(
            filter_by_sources(duplicates_df, sources)
        ),
    )
    for source in sources:
        reset(lake, source, confirm=True)
    map_parallel(
        lake.spark,
        lambda source: Consumer(lake, source, loaded_at=loaded_at).drain(
            streams[source]
        ),
        sources,
    )
    after_df = materialize(count_duplicates(lake, sources))
    require_empty(
        after_df.where("technical_duplicates > 0"), "the rebuilt tables repeat a line"
    )
    rebuilt_counts_df = after_df.selectExpr(
        "topic",
        "file_hash",
        "bronze_rows AS bronze_after",
        "malformed_rows AS malformed_after",
    )
    return (
        before_df.join(rebuilt_counts_df, ["topic", "file_hash"], "full")
        .fillna(0)
        .selectExpr(
            "topic",
            "file_hash",
            "bronze_rows + malformed_rows AS rows_before",
            "duplicated_lines",
            "technical_duplicates",
            "bronze_after",
            "malformed_after",
        )
    )


def run_with_crash(job: StreamJob, crash_batch: int, interval_seconds: float) -> None:
    """Run a job continuously, fail it after a batch is written but not checkpointed, and restart it.

    This is the worst-case failure point. The resulting tables must match an uninterrupted run.
    """

    def store_and_crash(batch_df: DataFrame, batch: Batch) -> None:
        job.store(batch_df, batch)
        if batch.number == crash_batch:
            raise RehearsedCrash

    failing_query = replace(job, store=store_and_crash).start(interval_seconds)
    try:
        failing_query.processAllAvailable()
    except StreamingQueryException as exc:
        if RehearsedCrash.__name__ not in str(exc):
            raise
    finally:
        failing_query.stop()

    resumed_query = job.start(interval_seconds)
    resumed_query.processAllAvailable()
    job.stop(resumed_query)
