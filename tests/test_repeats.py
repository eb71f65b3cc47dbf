"""Tests that duplicate detection is exact and avoids shuffling unique rows."""

import pytest
from pyspark.sql.functions import col, xxhash64

from farehouse.operators import duplicates
from farehouse.operators.ordered import MIN_GROUP_ROWS_SETTING
from farehouse.operators.sieve import might_contain
from farehouse.storage.scratch import materialize
from tests.support.reads import count_rows_read
from tests.support.shuffles import collect_shuffles
from tests.support.tables import to_sorted_tuples

ROWS = 30_000


def test_only_candidate_duplicates_are_shuffled(spark):
    df = spark.range(ROWS).selectExpr(
        "id", f"string(nullif(id % {ROWS - 100}, 7)) AS key"
    )
    flagged_df = duplicates.flag_duplicates(df, ["key"], ["id"], "is_repeat")
    assert (
        200 <= sum(shuffle.rows for shuffle in collect_shuffles(flagged_df)) < ROWS / 50
    )
    assert to_sorted_tuples(flagged_df, "id", "is_repeat") == to_sorted_tuples(
        df.selectExpr("id", f"id >= {ROWS - 100}")
    )


def test_sampling_scan_is_skipped_without_hot_keys(spark):
    df = materialize(
        spark.range(ROWS).selectExpr("id", f"string(id % {ROWS - 100}) AS key")
    )
    rows_read = count_rows_read(
        spark, lambda: duplicates.flag_duplicates(df, ["key"], ["id"], "is_repeat")
    )
    assert rows_read // ROWS == 2


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_hot_key_is_sliced_and_all_but_first_row_are_flagged(spark, hot_key):
    session = spark.newSession()
    session.conf.set(MIN_GROUP_ROWS_SETTING, "20")
    df = session.range(ROWS).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, string(id)) AS key"
    )
    flagged_df = duplicates.flag_duplicates(df, ["key"], ["id"], "is_repeat")
    assert any("_slice" in shuffle.columns for shuffle in collect_shuffles(flagged_df))
    expected_df = df.selectExpr("id", "id % 3 = 0 AND id > 0")
    assert to_sorted_tuples(flagged_df, "id", "is_repeat") == to_sorted_tuples(
        expected_df
    )


def test_hash_collisions_are_not_flagged_as_duplicates(spark):
    # The hash skips nulls, so (n, null) and (null, n) collide.
    key_exprs = [
        f"IF(id % 2 = {side}, id DIV 2, NULL) AS key_{side}" for side in (0, 1)
    ]
    df = spark.range(ROWS).selectExpr("id", *key_exprs)
    flagged_df = duplicates.flag_duplicates(df, ["key_0", "key_1"], ["id"], "is_repeat")
    assert to_sorted_tuples(flagged_df.groupBy("is_repeat").count()) == [(False, ROWS)]


@pytest.mark.parametrize(
    ("listed", "most_bytes"), [(0, 8), (20_000, 64), (20_000, 1 << 20)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, listed, most_bytes):
    df = spark.range(ROWS).withColumn("hash", xxhash64("id"))
    hashes_df = materialize(df.where(col("id") < listed).select("hash"))
    candidates_df = df.where(might_contain(col("hash"), hashes_df, most_bytes))
    assert candidates_df.where(f"id < {listed or ROWS}").count() == listed
