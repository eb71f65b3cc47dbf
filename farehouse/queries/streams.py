"""Streaming jobs run to completion on a replay of stored messages or change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farehouse.bronze.lake import Lake
from farehouse.bronze.upkeep import compact
from farehouse.functions.columns import alias_columns
from farehouse.operators.frames import union_all
from farehouse.queries.common import REPLAY_LOAD_TIME, create_temp_lake, create_views
from farehouse.session import map_parallel, run_concurrently
from farehouse.settings import Settings
from farehouse.sources.messages import POSITION
from farehouse.sources.specs import BRT, CABLE, ORIGIN_KEY, STREAMING_SOURCES, Source
from farehouse.sources.tables import TableFolder
from farehouse.storage.scratch import materialize, create_scratch_dir
from farehouse.streaming.cards import CardStateStore
from farehouse.streaming.consumer import Consumer, message_balance
from farehouse.streaming.demand import HourlyDemand
from farehouse.streaming.double_reads import DoubleReadDetector
from farehouse.streaming.recovery import run_with_crash
from farehouse.streaming.replay import replay, replay_topics

_SHARED_NAMES = ("event_id", "rider_key", "station_id", "line_name", "event_time")
_COMMON_NAMES = {
    BRT: (*_SHARED_NAMES, "amount", "detail"),
    CABLE: (*_SHARED_NAMES, "detail", "amount"),
}


def _create_consumer(tables: TableFolder, lake: Lake, source: Source) -> Consumer:
    return Consumer(lake, source, loaded_at=REPLAY_LOAD_TIME, archive=tables)


def _drain_into_lake(tables: TableFolder, batches: int) -> Lake:
    lake = create_temp_lake(tables)

    def drain_topic(source: Source) -> None:
        stream = replay_topics(tables["topic_messages"], [source], batches)
        _create_consumer(tables, lake, source).drain(stream)

    map_parallel(tables.spark, drain_topic, STREAMING_SOURCES)
    return lake


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both topics into Bronze and return the stored messages in a common schema."""
    lake = _drain_into_lake(TableFolder(spark, data_dir), batches=3)
    messages_df = union_all(
        lake.lines(source).withColumnsRenamed(
            dict(zip(source.columns, names, strict=True))
        )
        for source, names in _COMMON_NAMES.items()
    )
    lineage = alias_columns(file_hash="_file_hash", line_number="_source_line_number")
    return messages_df.select(
        *POSITION, *lineage, "reason", *_COMMON_NAMES[BRT], "partition_day"
    )


def stream_restart_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash of the continuous consumer and reconcile messages per topic partition."""
    tables = TableFolder(spark, data_dir)
    lake = create_temp_lake(tables)

    def consume_with_crash(source: Source) -> None:
        consumer = _create_consumer(tables, lake, source)
        job = consumer.job(replay_topics(tables["topic_messages"], [source]))
        run_with_crash(job, crash_batch=0, interval_seconds=0.1)
        consumer.log_run()

    map_parallel(spark, consume_with_crash, STREAMING_SOURCES)
    return message_balance(lake, STREAMING_SOURCES)


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both topics' files, written in broker order, and return daily row and file counts."""
    lake = _drain_into_lake(TableFolder(spark, data_dir), batches=1)
    num_partitions = max(spark.sparkContext.defaultParallelism, 3)

    def compact_topic(source: Source) -> DataFrame:
        table = lake.table(source.name)
        partitioned_df = table.read().repartitionByRange(num_partitions, *POSITION)
        table.commit(
            table.write_files(partitioned_df, rebalance=False),
            replacing=table.current(),
        )
        return compact(table).select(lit(source.name).alias("topic"), "*")

    return union_all(map_parallel(spark, compact_topic, STREAMING_SOURCES))


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate topic messages into hourly boardings and revenue by operator and zone."""
    views = create_views(spark, data_dir)
    stations, stream = run_concurrently(
        spark,
        lambda: materialize(views["stations"]),
        lambda: replay_topics(views["topic_messages"], STREAMING_SOURCES),
    )
    demand = HourlyDemand(
        spark, create_scratch_dir(spark, "hourly-demand"), stations, views.settings
    )
    demand.job(stream, REPLAY_LOAD_TIME).drain()
    return demand.read()


def stream_double_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnstile reads within a minute of a prior read of the same card at that station."""
    tables = TableFolder(spark, data_dir)
    detector = DoubleReadDetector(
        spark, create_scratch_dir(spark, "double-reads"), Settings()
    )
    detector.job(replay_topics(tables["topic_messages"], [BRT])).drain()
    return detector.read()


def stream_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log in ingestion order and return the final state of each card."""
    tables = TableFolder(spark, data_dir)
    card_store = CardStateStore(spark, create_scratch_dir(spark, "cards"), Settings())
    card_store.job(
        replay(tables["registry_log"], ["_ingested_at", *ORIGIN_KEY])
    ).drain()
    return card_store.read()
