"""Tests that large writes buffer few rows in memory and leave the caller's session unchanged."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from farehouse.operators.tasks import with_small_partitions
from farehouse.plans.warehouse import Warehouse
from tests.support.tables import to_sorted_tuples


def test_daily_partitions_are_written_without_buffering_all_rows(spark, tmp_path):
    def generate_batches(_):
        for n in range(200):
            file_count = len(list(tmp_path.rglob("*.parquet")))
            yield pa.record_batch(
                {"date_sk": [n % 3] * 10_000, "files_begun": [file_count] * 10_000}
            )

    df = spark.range(0, 1, 1, 1).mapInArrow(
        generate_batches, "date_sk bigint, files_begun bigint"
    )
    stored_df = (
        Warehouse(spark, tmp_path).table("fact_boarding").replace(df, rebalance=False)
    )
    assert to_sorted_tuples(stored_df.agg(count("*"), F.max("files_begun"))) == [
        (2_000_000, 3)
    ]
    assert len(stored_df.inputFiles()) == 3


def test_shuffle_partitions_scale_with_row_count_and_caller_conf_is_preserved(spark):
    session = spark.newSession()
    overrides = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.files.maxPartitionBytes": "1024",
        "spark.farehouse.minRowsToSliceGroup": "7",
    }
    for key, value in overrides.items():
        session.conf.set(key, value)
    original_conf = session.conf.getAll
    df = with_small_partitions(session.range(3), row_count=100_000_000)
    assert to_sorted_tuples(df) == [(0,), (1,), (2,)]
    assert df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "400"
    assert {key: df.sparkSession.conf.get(key) for key in overrides} == overrides
    assert session.conf.getAll == original_conf
