"""Detect cards read twice at the same station in the stream of turnstile messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farehouse.functions.columns import alias_columns
from farehouse.functions.times import seconds_between
from farehouse.operators.frames import union_all
from farehouse.operators.joins import semi_join
from farehouse.operators.ordered import OrderedGroups, lag
from farehouse.settings import Settings
from farehouse.silver.feeds import BRT
from farehouse.silver.staging import parse_rows
from farehouse.sources.messages import parse_messages
from farehouse.storage.scratch import cached, materialize, delete_materialized
from farehouse.storage.table import Batch, Table
from farehouse.streaming.job import StreamJob
from farehouse.streaming.shelves import shelf

_RIDER_STATION_KEYS = ["rider_key", "station_id"]
_READ_COLUMN_NAMES = [*_RIDER_STATION_KEYS, "ts_local", "event_id"]
_READ_BASE_SCHEMA = (
    "rider_key string, station_id string, ts_local timestamp_ntz, event_id string"
)
_READS_SCHEMA = f"{_READ_BASE_SCHEMA}, shelf string"
_FLAGS_SCHEMA = (
    f"{_READ_BASE_SCHEMA}, previous_event_id string, gap_s int, shelf string"
)


class DoubleReadDetector:
    """Stores distinct card reads and double-read flags, partitioned by date and card bucket.

    A late-arriving read can fall between two existing reads and add, change or remove a flag. Each
    batch therefore recomputes flags for its card and station pairs, in the affected partitions only.
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings):
        self._root = root
        self._settings = settings
        self._reads = Table(spark, f"{root}/reads", _READS_SCHEMA, partition_by="shelf")
        self._flags = Table(spark, f"{root}/flags", _FLAGS_SCHEMA, partition_by="shelf")

    def read(self) -> DataFrame:
        """Return the currently flagged reads."""
        return self._flags.read().drop("shelf")

    def job(self, messages_df: DataFrame) -> StreamJob:
        """Build the streaming job that flags double reads in the messages."""
        raw_df = parse_messages(messages_df, BRT.source, loaded_at=lit(None))
        reads_df = (
            parse_rows(raw_df, BRT, self._settings)
            .where("key_ok")
            .select(*_READ_COLUMN_NAMES)
            .dropna()
        )
        bucketed_df = reads_df.select("*", shelf("date(ts_local)"))
        return StreamJob(bucketed_df, self._store, f"{self._root}/progress")

    def _store(self, batch_df: DataFrame, batch: Batch) -> None:
        if self._flags.holds(batch):
            return
        with cached(batch_df.distinct()) as deduplicated_df:
            self._reads.append(deduplicated_df, batch)
            self._update_flags(deduplicated_df, batch)
        self._reads.tidy()

    def _update_flags(self, batch_df: DataFrame, batch: Batch) -> None:
        max_gap_seconds = self._settings.double_read_seconds
        interval = f"INTERVAL {max_gap_seconds} SECONDS"
        # A read can affect the next day's flags, and a day's flags can depend on the previous day.
        affected_days = (
            f"explode(sequence(date(ts_local), date(ts_local + {interval}))) AS day"
        )
        lookback_days = f"explode(sequence(date(cast(day AS timestamp_ntz) - {interval}), day)) AS earlier"
        partition_pairs = (
            batch_df.selectExpr("rider_key", affected_days)
            .selectExpr("*", lookback_days)
            .select(shelf("day"), shelf("earlier").alias("needed"))
            .distinct()
            .collect()
        )
        partitions = sorted({pair.shelf for pair in partition_pairs})
        batch_keys_df = batch_df.select(*_RIDER_STATION_KEYS)
        history_df = self._reads.read({pair.needed for pair in partition_pairs})
        candidates_df = materialize(semi_join(history_df, batch_keys_df).distinct())
        lagged_df = OrderedGroups(
            candidates_df, _RIDER_STATION_KEYS, ["ts_local", "event_id"]
        ).annotate(candidates_df, before=lag("event_id", "ts_local"))
        gap = seconds_between("before.ts_local", "ts_local")
        flag_columns = alias_columns(
            previous_event_id="before.event_id", gap_s=gap.cast("int")
        )
        flags_df = lagged_df.where(
            (col("before.event_id") != col("event_id"))
            & (gap <= max_gap_seconds)
            & col("shelf").isin(partitions)
        ).select(*_READ_COLUMN_NAMES, "shelf", *flag_columns)

        unchanged_df = self._flags.read(partitions).join(
            batch_keys_df, _RIDER_STATION_KEYS, "left_anti"
        )
        self._flags.sweep()
        self._flags.replace_partitions(
            partitions, union_all([unchanged_df, flags_df]), batch
        )
        delete_materialized(candidates_df)
