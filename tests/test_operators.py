"""Tests for the generic operators, with a focus on skewed data."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, lit, row_number, struct

from farehouse.errors import DataError
from farehouse.operators import duplicates, ordered
from farehouse.operators.frames import create_literal_table
from farehouse.operators.joins import lookup, lookup_dimension
from farehouse.operators.pagerank import pagerank
from farehouse.operators.ranking import get_top_n_per_group
from farehouse.profiling.changes import change_op_patterns
from farehouse.queries.common import create_views
from farehouse.session import tune_session
from farehouse.storage.scratch import materialize
from tests.support.tables import (
    assert_same_rows,
    get_query_plan,
    records,
    to_sorted_tuples,
)

ROWS = 6000


@pytest.fixture(scope="module")
def skewed(odd):
    """Skewed data: a third of the rows share one key and time, and another third have a null key."""
    return materialize(
        odd.spark.range(ROWS).selectExpr(
            "id",
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END AS key",
            "IF(id % 3 = 0, 5, nullif(id * 37 % 101, 7)) AS time",
            "IF(id % 997 < 2, id * 31 % 89, NULL) AS rare",
        )
    )


@pytest.mark.parametrize("keys", [["key"], ["key", "time"], []])
def test_sliced_groups_match_native_window_functions(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    cases = {
        "before": (ordered.lag("id", "rare"), lag(struct("id", "rare"))),
        "after": (ordered.lead("id"), lead(struct("id"))),
        "known": (ordered.last_non_null("rare"), last("rare", ignorenulls=True)),
        "highest": (ordered.running_max("rare"), F.max("rare")),
        "lowest": (ordered.running_min("rare"), F.min("rare")),
        "number": (ordered.row_number(), row_number()),
    }
    groups = ordered.OrderedGroups(skewed, keys, ["time", "id"])
    actual_df = groups.annotate(
        skewed, **{name: scan for name, (scan, _) in cases.items()}
    )
    expected_df = skewed.withColumns(
        {name: native.over(window) for name, (_, native) in cases.items()}
    )
    assert "_slice" in get_query_plan(actual_df)
    assert records(actual_df.orderBy("id")) == records(expected_df.orderBy("id"))


def test_slice_size_is_bounded(skewed):
    sliced_df = ordered.OrderedGroups(skewed, ["key"], ["time", "id"]).sliced(skewed)
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < ROWS / 8
    )


def test_small_groups_use_single_shuffle(skewed):
    groups = ordered.OrderedGroups(skewed, ["id"], ["time"])
    numbered_df = groups.annotate(skewed, number=ordered.row_number())
    assert get_query_plan(numbered_df).count("Exchange") == 1


def test_deduplicate_by_key_matches_flag_duplicates(skewed):
    flagged_df = duplicates.flag_duplicates(
        skewed, ["key"], ["time", "id"], "is_repeat"
    )
    deduplicated_df = duplicates.deduplicate_by_key(skewed, ["key"], ["time", "id"])
    assert flagged_df.count() == ROWS
    unflagged_df = flagged_df.where("NOT is_repeat")
    assert to_sorted_tuples(unflagged_df, *skewed.columns) == to_sorted_tuples(
        deduplicated_df, *skewed.columns
    )
    assert "partial_min" in get_query_plan(deduplicated_df)


@pytest.mark.parametrize("values", [[1, 1], [1, None]])
def test_duplicate_or_null_primary_key_raises(spark, values):
    with pytest.raises(DataError):
        duplicates.require_primary_key(
            create_literal_table(spark, [[v] for v in values], "id int"), "id"
        )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_query_plan(
        get_top_n_per_group(skewed, ["key"], ["id"], 3)
    )


@pytest.fixture
def never_broadcasting(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    return tune_session(session)


def test_lookup_against_large_aggregate_uses_skew_join(never_broadcasting):
    ids_df = never_broadcasting.range(0, 60_000, 1, 8)
    df = ids_df.selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = (
        never_broadcasting.range(2000).groupBy((col("id") % 1000).alias("key")).count()
    )
    joined_df = lookup(df, lookup_df, ["key"])
    assert sum(row["count"] == 2 for row in joined_df.collect()) == 20_666
    assert "skew=true" in get_query_plan(joined_df)


def test_dimension_is_broadcast_only_below_size_threshold(never_broadcasting):
    df = never_broadcasting.range(9).selectExpr("nullif(id % 3, 2) AS key")
    dimension_df = materialize(df.distinct().withColumn("found", lit(True)))
    broadcast_df, shuffled_df = (
        lookup_dimension(df, dimension_df, ["key"], limit) for limit in (1 << 20, 10)
    )
    assert "Broadcast" in get_query_plan(
        broadcast_df
    ) and "Broadcast" not in get_query_plan(shuffled_df)
    assert to_sorted_tuples(broadcast_df) == to_sorted_tuples(shuffled_df)


def test_pagerank_converges_with_broadcast_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "c", 1),
        ("c", "a", 2),
        ("c", "end", 5),
    ]
    edges_df = create_literal_table(
        session, edges, "source string, target string, weight bigint"
    )
    scores = dict(to_sorted_tuples(pagerank(edges_df), "node", "score"))
    contributions = {
        "a": scores["c"] * 2 / 7,
        "b": scores["a"] * 3 / 4,
        "c": scores["a"] / 4 + scores["b"],
        "end": scores["c"] * 5 / 7,
    }
    base_score = (0.15 + 0.85 * scores["end"]) / 4
    assert scores == pytest.approx(
        {node: base_score + 0.85 * contributions[node] for node in scores}, 1e-9
    )


@pytest.mark.parametrize("ops_per_chunk", [1, 3])
def test_change_op_patterns_are_independent_of_chunk_size(odd, ops_per_chunk):
    changes_df = create_views(odd.spark, odd.folder)["accepted_registry_log"]
    actual_df = change_op_patterns(changes_df, ops_per_chunk=ops_per_chunk)
    assert_same_rows(records(actual_df), odd.sql("change_op_patterns"))
