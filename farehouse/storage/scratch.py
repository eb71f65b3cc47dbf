"""Temporary storage for intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import gc
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from farehouse.errors import SetupError
from farehouse.session import is_local
from farehouse.storage import files

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise SetupError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farehouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted on application exit."""
    scratch_dir = files.allocate_unique_path(get_checkpoint_dir(spark), f"{prefix}-")
    files.create_directory(spark, scratch_dir)
    files.delete_if_owned(spark, scratch_dir, at_exit=True)
    return scratch_dir


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back to avoid recomputation.

    The files survive executor loss and, unlike an RDD checkpoint, support column pruning and give
    the planner accurate size statistics. For data that is mostly hex digests, zstd ``compression``
    takes about half the space of Spark's default.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    rows.write.parquet(f"{scratch_dir}/rows", compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    _materialized_paths[materialized_df] = scratch_dir
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing results of ``materialize``. They must not be read afterwards."""
    for df in dfs:
        files.delete_if_owned(df.sparkSession, _materialized_paths.pop(df))


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark removes unreferenced shuffle files.

    Spark only detects them after a GC, which may otherwise not run for another 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the context, without truncating its lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
