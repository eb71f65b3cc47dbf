"""Partition sizing that keeps each task's rows in memory.

Spark sizes tasks by compressed bytes. Fare rows take about ten times as much space in a sort, so a
task of the default size spills to disk.
"""

from __future__ import annotations

from contextlib import suppress
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

_ROWS_PER_TASK = 250_000
_SHUFFLE_BYTES = 16 << 20
_MAX_OPEN_FILES = 24
_SHUFFLE_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def with_small_partitions(df: DataFrame, row_count: int = 0) -> DataFrame:
    """Rebind ``df``, and anything derived from the result, to a tuned copy of its session.

    Shuffles use small partitions, and enough of them for ``row_count`` rows; input file splits are
    unchanged. Partitioned writes use concurrent file writers and sort only if a task opens too many
    files. Existing session settings that produce smaller tasks are preserved.
    """
    spark = df.sparkSession
    conf, new_session = spark.conf, spark.newSession()
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    lower_bounds = {
        "spark.sql.shuffle.partitions": row_count // _ROWS_PER_TASK,
        "spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES,
    }
    settings = dict(conf.getAll.items() - new_session.conf.getAll.items())
    settings |= {
        key: max(minimum, int(conf.get(key))) for key, minimum in lower_bounds.items()
    }
    shuffle_bytes = parse_bytes(conf.get(_SHUFFLE_BYTES_SETTING))
    settings[_SHUFFLE_BYTES_SETTING] = min(shuffle_bytes, _SHUFFLE_BYTES)
    for key, value in settings.items():
        # Application-level configs cannot be set per session, but already apply.
        with suppress(AnalysisException):
            new_session.conf.set(key, str(value))

    view = f"rows_{uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return new_session.table(f"{conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
