"""Lineage from the dashboard's daily metrics to their source files, lines and ingestion runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from farehouse.bronze.triage import OK
from farehouse.functions.columns import alias_columns, sum_money
from farehouse.operators.frames import union_all
from farehouse.operators.joins import lookup
from farehouse.sources.deliveries import value_by_source
from farehouse.sources.specs import EVENT_FEEDS, FILE_HASH, LINE_NUMBER, ORIGIN_KEY
from farehouse.sources.tables import Tables


def with_bronze_lineage(events: DataFrame, bronze: Tables) -> DataFrame:
    """Add the source file name and ingestion time from each stored boarding's Bronze row."""
    lineage = union_all(
        bronze[feed.name]
        .select(*ORIGIN_KEY, "_source_file", "_ingested_at")
        .withColumn("operator_code", lit(feed.operator_code))
        for feed in EVENT_FEEDS
    )
    return events.join(lineage, ["operator_code", *ORIGIN_KEY], "left")


def trace_to_source(boardings: DataFrame, ingest_log: DataFrame) -> DataFrame:
    """Return boardings, revenue, line range and ingestion run per day, operator and source file.

    ``boardings`` must have ``_source_file`` and ``_ingested_at``. The run ID comes from the file's
    earliest OK row in the log. It is null if there is none, as for lines ingested as messages.
    """
    commits = (
        ingest_log.where(col("status") == OK)
        .groupBy(
            value_by_source(EVENT_FEEDS, lambda feed: feed.operator_code).alias(
                "operator_code"
            ),
            col("file_hash").alias(FILE_HASH),
        )
        .agg(*alias_columns(run_id="min(struct(started_at, run_id)).run_id"))
    )
    group_keys = [expr("date(ts_local) AS event_date"), "operator_code", FILE_HASH]
    source_aggs = {"source_file": "min(_source_file)", "loaded_at": "min(_ingested_at)"}
    metric_aggs = {
        "first_line": f"min({LINE_NUMBER})",
        "last_line": f"max({LINE_NUMBER})",
        "boardings": "count(*)",
        "amount": sum_money(),
    }
    file_metrics = boardings.groupBy(*group_keys).agg(
        *alias_columns(**source_aggs, **metric_aggs)
    )
    return lookup(file_metrics, commits, ["operator_code", FILE_HASH]).select(
        "event_date", "operator_code", FILE_HASH, *source_aggs, "run_id", *metric_aggs
    )
