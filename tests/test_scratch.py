"""Tests for reclaiming disk space during long-running jobs."""

import time

from farehouse.storage.scratch import cleanup_shuffle_files


def test_cleanup_removes_shuffle_of_completed_job(spark):
    spark_context = spark._jsc.sc()
    spark.range(100).repartition(3).collect()
    shuffle_id = spark_context.newShuffleId() - 1
    tracker = spark_context.env().mapOutputTracker()
    deadline = time.monotonic() + 60
    while tracker.containsShuffle(shuffle_id) and time.monotonic() < deadline:
        cleanup_shuffle_files(spark)
        time.sleep(1)
    assert not tracker.containsShuffle(shuffle_id)
