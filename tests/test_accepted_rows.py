"""Test that building a fact from Bronze and checking its primary key shuffles only candidate duplicates."""

import pytest

from farehouse.operators import duplicates
from farehouse.queries import gold, silver
from farehouse.queries.common import create_views
from farehouse.storage.table import Table
from tests.support.shuffles import collect_shuffles
from tests.support.tables import assert_same_rows, records, to_sorted_tuples


def test_unique_payments_are_accepted_without_shuffle(sample):
    accepted_df = create_views(sample.spark, sample.folder)["accepted_bus_transactions"]
    assert (
        sum(shuffle.rows for shuffle in collect_shuffles(accepted_df))
        < accepted_df.count() / 20
    )


def test_primary_key_check_shuffles_only_candidates_and_detects_single_null(spark):
    df = spark.range(30_000).selectExpr("string(nullif(id % 29999, 5)) AS key")
    violations_df = duplicates.find_primary_key_violations(df, "key")
    assert sum(shuffle.rows for shuffle in collect_shuffles(violations_df)) < 300
    assert set(to_sorted_tuples(violations_df)) == {("0", 2), (None, 1)}


@pytest.mark.parametrize("query", [gold.fact_boarding, silver.stage_brt_validations])
def test_duplicate_prefilter_preserves_results_on_edge_case_feeds(odd, query):
    session = odd.spark.newSession()
    session.conf.set(duplicates.MIN_PREFILTER_ROWS_SETTING, "0")
    assert_same_rows(records(query(session, odd.folder)), odd.sql(query.__name__))
