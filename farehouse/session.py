"""Spark session setup and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 32
# Query results do not depend on these settings, ANSI mode or the session time zone.
TUNING = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Let different queries reuse cached generated code for their common stages.
    "spark.sql.codegen.useIdInClassName": "false",
}
LOCAL_TUNING = {
    # Fare data compresses so well that coalescing shuffle partitions by size leaves cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    # Listing date partitions on local disk is faster than starting a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}
_STARTUP_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Without ``master``, the cluster is chosen by spark-submit."""
    builder = SparkSession.builder.appName("farehouse")
    if master:
        builder = builder.master(master)
    return tune_session(
        builder.config(map=_STARTUP_CONFIG | (config or {})).getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply performance settings that are not already set on the session.

    Only ``get_session`` calls this. Jobs never modify a session passed to them.
    """
    settings = dict(TUNING)
    if is_local(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        settings |= LOCAL_TUNING | {"spark.sql.shuffle.partitions": cores}
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def map_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently over a small number of items so that small jobs share the cluster.

    Waits for all jobs to finish before raising the first failure.
    """
    items = list(items)
    if len(items) <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Each thread gets its own copy of the job group and the other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently."""
    return map_parallel(spark, lambda step: step(), steps)
