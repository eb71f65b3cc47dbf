"""Streaming aggregation of hourly boardings and revenue, read directly from the topics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, nullif, substring_index

from farehouse.functions.columns import alias_columns, sum_money
from farehouse.functions.times import month_start, timestamp_literal
from farehouse.operators import rules
from farehouse.operators.frames import union_all
from farehouse.session import run_concurrently
from farehouse.settings import Settings
from farehouse.silver.feeds import BRT, CABLE, EVENT_RULES, Feed
from farehouse.silver.staging import parse_rows
from farehouse.silver.stations import with_zone
from farehouse.sources.messages import parse_messages
from farehouse.storage.scratch import cached
from farehouse.storage.table import Batch, Table
from farehouse.streaming.job import StreamJob
from farehouse.streaming.shelves import distinct_values, shelf

_GROUP_KEYS = ["hour_start", "operator_code", "zone_id"]
_RECORD_COLUMNS = [
    "operator_code",
    "event_id",
    "rider_key",
    "station_id",
    "ts_local",
    "amount",
]
_RECORDS_SCHEMA = (
    "operator_code string, event_id string, rider_key string, station_id string, "
    "ts_local timestamp_ntz, amount decimal(10,2), shelf string"
)
_HOUR_START_EXPR = (
    "cast(date(ts_local) AS timestamp_ntz) + make_dt_interval(0, hour(ts_local))"
)
_TOTALS_SCHEMA = (
    "hour_start timestamp_ntz, operator_code string, zone_id bigint, boardings bigint, "
    "amount decimal(20,2), month date"
)
_EXCLUDED_COUNTS_SCHEMA = "operator_code string, reason string, messages bigint"


class HourlyDemand:
    """Maintains totals per local hour, operator and zone, plus counts of excluded messages.

    All valid records are stored for deduplication, so late or redelivered records count exactly
    once, in their event-time hour. Each batch is checked only against its own date and rider
    bucket partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str, stations_df: DataFrame, settings: Settings
    ):
        self._root = root
        self._stations = stations_df
        self._settings = settings
        self.records = Table(
            spark, f"{root}/records", _RECORDS_SCHEMA, partition_by="shelf"
        )
        self.totals = Table(
            spark, f"{root}/totals", _TOTALS_SCHEMA, partition_by="month"
        )
        self.left_out = Table(spark, f"{root}/left_out", _EXCLUDED_COUNTS_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current hourly totals."""
        return self.totals.read().drop("month")

    def job(
        self, messages_df: DataFrame, loaded_at: datetime | None = None
    ) -> StreamJob:
        """Build the job for both topics, excluding events dated after ``loaded_at`` (or today)."""
        now = expr("convert_timezone(current_timezone(), 'UTC', localtimestamp())")
        load_time = timestamp_literal(loaded_at) if loaded_at else now
        records_df = union_all(
            self._records(messages_df, feed, load_time) for feed in (BRT, CABLE)
        )
        return StreamJob(records_df, self._store, f"{self._root}/progress")

    def _records(
        self, messages_df: DataFrame, feed: Feed, load_time: Column
    ) -> DataFrame:
        raw_df = parse_messages(messages_df, feed.source, load_time)
        first_violation = substring_index(
            rules.list_violated_rules(EVENT_RULES), ",", 1
        )
        return (
            parse_rows(raw_df, feed, self._settings, "_ingested_at", "reason")
            .withColumn("reason", coalesce("reason", nullif(first_violation, lit(""))))
            .select(*_RECORD_COLUMNS, shelf("date(ts_local)"), "reason")
        )

    def _store(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process a micro-batch. Records are committed last so a retry deduplicates identically."""
        if self.records.holds(batch):
            return
        with cached(batch_df):
            valid_df = batch_df.where("reason IS NULL").drop("reason")
            existing_df = self.records.read(distinct_values(valid_df, "shelf"))
            new_files = self.records.write_files(
                valid_df.distinct().subtract(existing_df)
            )
            run_concurrently(
                self.totals.spark,
                lambda: self._add_to_totals(self.records.read_files(new_files), batch),
                lambda: self._add_to_left_out(
                    batch_df.where("reason IS NOT NULL"), batch
                ),
            )
        self.records.commit(new_files, batch=batch)
        self.records.tidy()

    def _add_to_totals(self, new_records_df: DataFrame, batch: Batch) -> None:
        batch_totals_df = (
            with_zone(new_records_df, self._stations, "station_id", "zone_id")
            .groupBy(
                *alias_columns(
                    hour_start=_HOUR_START_EXPR, month=month_start("ts_local")
                ),
                *_GROUP_KEYS[1:],
            )
            .agg(*alias_columns(boardings="count(*)", amount=sum_money()))
        )
        with cached(batch_totals_df):
            months = distinct_values(batch_totals_df, "month")
            totals_df = (
                union_all([self.totals.read(months), batch_totals_df])
                .groupBy(*_GROUP_KEYS, "month")
                .agg(*alias_columns(boardings="sum(boardings)", amount=sum_money()))
            )
            self.totals.sweep()
            self.totals.replace_partitions(months, totals_df, batch)

    def _add_to_left_out(self, excluded_df: DataFrame, batch: Batch) -> None:
        self.left_out.sweep()
        old_files = self.left_out.current()
        counts_df = (
            union_all(
                [
                    self.left_out.read_files(old_files),
                    excluded_df.withColumn("messages", lit(1)),
                ]
            )
            .groupBy("operator_code", "reason")
            .agg(*alias_columns(messages="sum(messages)"))
        )
        self.left_out.commit(
            self.left_out.write_files(counts_df), replacing=old_files, batch=batch
        )
