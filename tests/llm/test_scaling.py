"""Test query plans used only for large corpora, and mid-task failures."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import count
from farehouse.llm.frames import join_auto_broadcast
from farehouse.storage.scratch import materialize
from tests.support.tables import get_query_plan


def test_skewed_join_key_is_split_across_tasks(unbroadcast):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        unbroadcast.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    unbroadcast.conf.set("spark.sql.shuffle.partitions", "40")
    skewed_df = unbroadcast.range(0, 30_000, 1, 4).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id) AS key"
    )
    key_counts_df = materialize(skewed_df.groupBy("key").agg(count("*").alias("size")))
    joined_df = join_auto_broadcast(skewed_df, key_counts_df, ["key"], "left")
    assert sum(row["size"] == 10_000 for row in joined_df.collect()) == 10_000
    assert "skew=true" in get_query_plan(joined_df)
