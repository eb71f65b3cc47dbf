"""Tests comparing Bloom filter results with exact matches."""

import re

import pytest

from farehouse.operators.joins import semi_join
from farehouse.operators.sieve import split_by_bloom_filter
from tests.support.tables import get_query_plan


def collect_sorted_ids(df) -> list[int]:
    return sorted(row["id"] for row in df.collect())


@pytest.fixture(scope="module")
def rows(spark):
    """Input with a null key in a third of the rows and column names that clash with internal ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    conflicting_columns = [
        f"1 AS `{name}`" for name in ("Block", "bitmap", "passed", "odd.name")
    ]
    return session.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id) AS key", *conflicting_columns
    )


@pytest.mark.parametrize(
    "listed", ["false", "id % 10 = 1 AND key > 0", "key IS NULL OR id < 100"]
)
def test_no_false_negatives_and_few_false_positives(rows, listed):
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, rows.where(listed).select("key")
    )
    candidate_ids = collect_sorted_ids(candidates_df)
    expected_ids = collect_sorted_ids(rows.where(listed))
    assert (
        set(expected_ids) <= set(candidate_ids)
        and len(candidate_ids) < len(expected_ids) + 150
    )
    assert sorted(candidate_ids + collect_sorted_ids(unmatched_df)) == list(
        range(30_000)
    )
    assert candidates_df.dtypes == unmatched_df.dtypes == rows.dtypes


@pytest.mark.parametrize("n_keys, passes_all", [(16_000, False), (17_000, True)])
def test_saturated_filter_has_no_false_negatives(rows, n_keys, passes_all):
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, rows.where(f"id < {n_keys}").select("id", "key"), most_bytes=4096
    )
    assert collect_sorted_ids(candidates_df)[:n_keys] == list(range(n_keys))
    assert unmatched_df.isEmpty() == passes_all


def test_filter_is_applied_before_semi_join_shuffle(rows):
    keys_df = rows.where("id < 100").select("key")
    plan = get_query_plan(
        semi_join(split_by_bloom_filter(rows, keys_df).likely, keys_df)
    )
    plan_nodes = re.findall(
        "SortMergeJoin|Exchange hash|Generate|BroadcastHashJoin|Range", plan
    )
    assert plan_nodes[:5] == [
        "SortMergeJoin",
        "Exchange hash",
        "Generate",
        "BroadcastHashJoin",
        "Range",
    ]


def test_key_type_mismatch_raises(rows):
    with pytest.raises(ValueError, match="same types"):
        split_by_bloom_filter(rows, rows.selectExpr("int(key) AS key"))
