"""Tables that are updated incrementally with each load instead of being rebuilt.

A store tracks each merged load with a fingerprint of its rows. Merges are idempotent: repeating one,
or resuming after an interruption, gives the same rows as a single successful run. Rows added to a
load later are merged as another batch (an ``instalment`` partition), so a month need not be complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from farehouse.features.riders import backfill
from farehouse.functions.columns import alias_columns, total, sum_money
from farehouse.functions.times import month_start
from farehouse.gold.aggregates import DEMAND_GRAIN
from farehouse.operators import rules
from farehouse.operators.duplicates import deduplicate_by_key
from farehouse.operators.fingerprint import count_and_fingerprint
from farehouse.operators.frames import union_all
from farehouse.operators.joins import semi_join
from farehouse.operators.sieve import split_by_bloom_filter
from farehouse.session import map_parallel, run_concurrently
from farehouse.settings import PEAK_FACTOR, Settings
from farehouse.silver import registry
from farehouse.silver.events import is_transfer
from farehouse.silver.feeds import get_feeds
from farehouse.silver.quality import quarantine
from farehouse.silver.staging import stage_registry_log, parse_rows
from farehouse.silver.stations import with_zone
from farehouse.sources.specs import ORIGIN_KEY, REGISTRY, SOURCE_ORDER
from farehouse.storage.scratch import materialize
from farehouse.storage.table import Batch, Table
from farehouse.storage.upserts import UpsertTable

_RECORD_KEY = ("record_high", "record_low")
_DEMAND_SCHEMA = (
    "event_date date, event_hour int, operator_code string, zone_id bigint, is_transfer boolean, "
    "boardings bigint, amount decimal(20,2)"
)
_RESTATEMENTS_SCHEMA = (
    "load_month date, event_date date, operator_code string, boardings_before bigint, "
    "boardings_after bigint, amount_before decimal(20,2), amount_after decimal(20,2), "
    "instalment string"
)


def list_load_months(dfs: Iterable[DataFrame]) -> list[date]:
    """Return the first day of each ingestion month found in the DataFrames, oldest first."""
    months = union_all(
        df.select(month_start("_ingested_at").alias("month")) for df in dfs
    )
    return sorted(row.month for row in months.distinct().collect())


def filter_by_load_month(df: DataFrame, month: date) -> DataFrame:
    """Return the rows ingested in a month, using a range predicate that pushes down to Parquet."""
    start, end = (
        f"TIMESTAMP_NTZ'{day:%Y-%m}-01'" for day in (month, month + timedelta(days=31))
    )
    return df.where(f"_ingested_at >= {start} AND _ingested_at < {end}")


class _LoadBatch(NamedTuple):
    """Identifies a load's contents at a point in time. The id is used as the partition value."""

    load: str
    id: str

    @classmethod
    def of(cls, load: str, dfs: Iterable[DataFrame]) -> _LoadBatch:
        fingerprint = count_and_fingerprint(
            union_all(df.select(*ORIGIN_KEY) for df in dfs)
        )
        return cls(
            load,
            "i" + hashlib.sha256(f"{load} {fingerprint}".encode()).hexdigest()[:24],
        )

    @classmethod
    def merged_into(cls, table: Table) -> list[_LoadBatch]:
        return [cls(*writer.rsplit(" ", 1)) for writer in table.progress()]

    @property
    def batch(self) -> Batch:
        return Batch(f"{self.load} {self.id}")

    def write(
        self, df: DataFrame, table: Table, merged_batches: Iterable[_LoadBatch]
    ) -> None:
        """Write this batch's rows, replacing any partitions left by incomplete merges."""
        stale_files = table.current(
            set(table.partitions()) - {batch.id for batch in merged_batches}
        )
        new_files = table.write_files(
            df.withColumn("instalment", lit(self.id)), rebalance=False
        )
        table.commit(new_files, replacing=stale_files)


def write_backfill(
    events: DataFrame,
    path: str,
    cutoffs: Sequence[date],
    peak_factor: float = PEAK_FACTOR,
) -> DataFrame:
    """Overwrite the rider feature partitions for the given cutoffs and return the full table."""
    table = Table(events.sparkSession, path, partition_by="cutoff_date")
    table.replace_partitions(cutoffs, backfill(events, cutoffs, peak_factor))
    return table.read()


class HistoryStore:
    """Incrementally maintained card history.

    A late-arriving change can split, renumber or remove versions, or make a former no-op change take
    effect. All accepted changes are therefore retained and replayed for the cards in each load.
    """

    def __init__(
        self, spark: SparkSession, root: str, zones: DataFrame, settings: Settings
    ):
        self._spark = spark
        self._zones = zones
        self._settings = settings
        self._changes = Table(spark, f"{root}/changes", partition_by="instalment")
        self._history = UpsertTable(
            spark, f"{root}/history", resolve=self._newest_replay
        )
        self.quarantine = Table(spark, f"{root}/quarantine", partition_by="instalment")

    def read(self) -> DataFrame:
        """Return the history across all loads merged so far."""
        return self._history.read().drop("merge_no")

    def merged_loads(self) -> list[str]:
        """Return the names of the fully merged loads."""
        return sorted(
            {batch.load for batch in _LoadBatch.merged_into(self._history.table)}
        )

    def merge_by_month(self, raw_changes: DataFrame) -> None:
        """Merge the changes one load month at a time, oldest first."""
        months = list_load_months([raw_changes])
        for month in months:
            self.merge(str(month), filter_by_load_month(raw_changes, month))
        if not months:
            self.merge("no changes", raw_changes)

    def merge(self, load: str, raw_changes: DataFrame) -> None:
        """Merge a load of raw changes, leaving the versions of other cards unchanged."""
        load_batch = _LoadBatch.of(load, [raw_changes])
        merged_batches = _LoadBatch.merged_into(self._history.table)
        if load_batch in merged_batches:
            return
        if previous_ids := [batch.id for batch in merged_batches if batch.load == load]:
            tables = (self._changes, self.quarantine)
            processed_keys = union_all(
                table.read(previous_ids).select(*ORIGIN_KEY) for table in tables
            )
            new_changes = raw_changes.join(
                processed_keys, list(ORIGIN_KEY), "left_anti"
            )
            raw_changes = materialize(new_changes.select(*raw_changes.columns))
        staged = stage_registry_log(raw_changes, self._settings)
        accepted = rules.filter_accepted(staged).drop(
            "reject_rules", "warn_rules", "original_row"
        )
        rejected = quarantine({REGISTRY.name: staged}, self._settings)
        run_concurrently(
            self._spark,
            lambda: load_batch.write(accepted, self._changes, merged_batches),
            lambda: load_batch.write(rejected, self.quarantine, merged_batches),
        )
        changed_cards = self._changes.read([load_batch.id]).select("card")
        candidates = split_by_bloom_filter(
            self._changes.read().drop("instalment"), changed_cards
        ).likely
        changes_to_replay = materialize(semi_join(candidates, changed_cards))
        versions = registry.history(changes_to_replay, self._zones)
        self._history.upsert(
            versions.withColumn("merge_no", lit(len(merged_batches))), load_batch.batch
        )

    @staticmethod
    def _newest_replay(versions: DataFrame) -> DataFrame:
        """Return each card's versions from the latest load that changed it."""
        latest_merges = versions.groupBy("card").agg(
            F.max("merge_no").alias("merge_no")
        )
        return semi_join(versions, latest_merges)


class DemandStore:
    """Incrementally maintained demand aggregate, with a log of the days that each load restated.

    A record's first occurrence determines whether and where it counts, and a later load may contain
    an earlier one. A narrow ledger therefore stores each load's deduplicated records. A merge adds all
    of them, then retracts the later occurrence of the few records already seen in previous loads.
    """

    def __init__(
        self, spark: SparkSession, root: str, stations: DataFrame, settings: Settings
    ):
        self._spark = spark
        self._stations = stations
        self._settings = settings
        self._ledger = Table(spark, f"{root}/first_copies", partition_by="instalment")
        self.demand = Table(
            spark, f"{root}/demand", _DEMAND_SCHEMA, partition_by="event_date"
        )
        self._restatements = Table(
            spark, f"{root}/restatements", _RESTATEMENTS_SCHEMA, "instalment"
        )

    def merged_loads(self) -> list[str]:
        """Return the months whose loads are fully merged."""
        return sorted({batch.load for batch in _LoadBatch.merged_into(self.demand)})

    def restatements(self) -> DataFrame:
        """Return the days and operators changed by each merge, with totals before and after."""
        return self._restatements.read().drop("instalment")

    def merge_by_month(self, raw_feeds: Mapping[str, DataFrame]) -> None:
        """Merge the event feeds one load month at a time, oldest first."""

        def append_to_ledger(month: date) -> _LoadBatch:
            monthly_feeds = {
                name: filter_by_load_month(df, month) for name, df in raw_feeds.items()
            }
            return self._enter_in_ledger(month, monthly_feeds)

        # Ledger writes are independent across loads; only the merges must run sequentially.
        for load_batch in map_parallel(
            self._spark, append_to_ledger, list_load_months(raw_feeds.values())
        ):
            self._merge_entered(load_batch)

    def merge(self, month: date, raw_feeds: Mapping[str, DataFrame]) -> None:
        """Merge one month's load of the event feeds, rewriting only the affected date partitions."""
        self._merge_entered(self._enter_in_ledger(month, raw_feeds))

    def _merge_entered(self, load_batch: _LoadBatch) -> None:
        merged_batches = _LoadBatch.merged_into(self.demand)
        if load_batch in merged_batches:
            return
        delta = materialize(self._difference(load_batch, merged_batches))
        dates = [
            row.event_date for row in delta.select("event_date").distinct().collect()
        ]
        demand_with_delta = union_all(
            [self.demand.read(dates).withColumn("is_old", lit(True)), delta]
        )
        updated_demand = (
            demand_with_delta.groupBy(*DEMAND_GRAIN)
            .agg(*alias_columns(boardings="sum(boardings)", amount=sum_money()))
            .where("boardings > 0")
        )
        restatements = self._restated_days(
            date.fromisoformat(load_batch.load), demand_with_delta
        )
        new_files, _ = run_concurrently(
            self._spark,
            lambda: self.demand.write_files(updated_demand),
            lambda: load_batch.write(restatements, self._restatements, merged_batches),
        )
        self.demand.commit(
            new_files, replacing=self.demand.current(dates), batch=load_batch.batch
        )

    def _enter_in_ledger(
        self, month: date, raw_feeds: Mapping[str, DataFrame]
    ) -> _LoadBatch:
        """Append the load's deduplicated records to the ledger, skipping those in its earlier batches."""
        load_batch = _LoadBatch.of(str(month), raw_feeds.values())
        if not self._ledger.holds(load_batch.batch):
            deduplicated = deduplicate_by_key(
                self._copies(raw_feeds), _RECORD_KEY, SOURCE_ORDER
            )
            merged_batches = _LoadBatch.merged_into(self.demand)
            if previous_ids := [
                batch.id for batch in merged_batches if batch.load == load_batch.load
            ]:
                deduplicated = deduplicated.join(
                    self._ledger.read(previous_ids),
                    [*_RECORD_KEY, *ORIGIN_KEY],
                    "left_anti",
                )
            entries = deduplicated.withColumn("instalment", lit(load_batch.id))
            self._ledger.append(entries, load_batch.batch, rebalance=False)
        return load_batch

    def _copies(self, raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
        """Parse rows into keyed records; ``counted`` holds the grain and amount, or null if rejected."""

        def parse_feed(name: str) -> DataFrame:
            feed = get_feeds(self._settings)[name]
            # Two hashes with different seeds form a 128-bit record key.
            hash_args = ", ".join(f"isnull({expr}), {expr}" for expr in feed.identity)
            record_key = {
                key_col: f"xxhash64('{key_col}', operator_code, {hash_args})"
                for key_col in _RECORD_KEY
            }
            is_accepted = rules.passes_all_rules(
                [*feed.row_rules, *feed.optional_rules]
            )
            parsed = parse_rows(
                raw_feeds[name], feed, self._settings, *SOURCE_ORDER, "_ingested_at"
            )
            return parsed.select(
                "*", *alias_columns(**record_key, is_accepted=is_accepted)
            )

        demand_columns = alias_columns(
            event_date="date(ts_local)",
            event_hour="hour(ts_local)",
            operator_code="operator_code",
            zone_id="zone_id",
            is_transfer=is_transfer(),
            amount="amount",
        )
        records = union_all(map(parse_feed, raw_feeds))
        return with_zone(records, self._stations, "station_id", "zone_id").select(
            *_RECORD_KEY,
            *SOURCE_ORDER,
            when(col("is_accepted"), struct(*demand_columns)).alias("counted"),
        )

    def _difference(
        self, load_batch: _LoadBatch, merged_batches: list[_LoadBatch]
    ) -> DataFrame:
        """Compute the delta that a ledger batch applies to each row of the aggregate."""
        incoming = self._ledger.read([load_batch.id])
        deltas = [incoming.selectExpr("1 AS sign", "counted")]
        if merged_batches:
            retractions = self._losers(
                self._ledger.read([batch.id for batch in merged_batches]), incoming
            )
            deltas.append(retractions.selectExpr("-1 AS sign", "counted"))
        return (
            union_all(deltas)
            .where("counted IS NOT NULL")
            .select("sign", "counted.*")
            .groupBy(*DEMAND_GRAIN)
            .agg(
                *alias_columns(boardings="sum(sign)", amount=sum_money("sign * amount"))
            )
            .where("boardings != 0 OR amount != 0")
        )

    @staticmethod
    def _losers(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """For each key in both inputs, return the later of the incoming and earliest existing record.

        Existing loads are Bloom-filtered without a shuffle. Only one hash column of the candidates
        is shuffled, followed by the few rows that match it.
        """
        join_key = _RECORD_KEY[0]
        incoming_keys = incoming.select(join_key)
        duplicate_keys = materialize(
            incoming_keys.join(
                split_by_bloom_filter(existing, incoming_keys).likely,
                join_key,
                "left_semi",
            )
        )
        candidates = split_by_bloom_filter(
            union_all([existing, incoming.withColumn("is_new", lit(True))]),
            duplicate_keys,
        ).likely
        earliest_template = f"min(struct({', '.join(SOURCE_ORDER)}, counted)) FILTER (WHERE is_new IS {{}})"
        return (
            candidates.join(duplicate_keys, join_key, "left_semi")
            .groupBy(*_RECORD_KEY)
            .agg(
                *alias_columns(
                    new=earliest_template.format("TRUE"),
                    old=earliest_template.format("NULL"),
                )
            )
            .where("new IS NOT NULL AND old IS NOT NULL")
            .selectExpr("greatest(new, old).counted AS counted")
        )

    @staticmethod
    def _restated_days(month: date, demand_with_delta: DataFrame) -> DataFrame:
        return (
            demand_with_delta.groupBy(
                lit(month).alias("load_month"), "event_date", "operator_code"
            )
            .agg(
                *alias_columns(
                    boardings_before=total("IF(is_old, boardings, 0)"),
                    boardings_after=total("boardings"),
                    amount_before=sum_money("IF(is_old, amount, 0)"),
                    amount_after=sum_money(),
                )
            )
            .where(
                "boardings_before != boardings_after OR amount_before != amount_after"
            )
        )
