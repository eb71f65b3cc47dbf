"""Tests that the event key integrity check is exact and shuffles far fewer rows than it reads."""

from farehouse.governance import integrity
from farehouse.storage.scratch import materialize
from tests.support.shuffles import collect_shuffles
from tests.support.tables import to_sorted_tuples

ROWS = 100_000


def test_detects_null_and_duplicate_keys_without_full_shuffle(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        integrity,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    key_exprs = {
        "unified_events": "id",
        "fact_boarding": f"id % {ROWS - 1}",
        "fact_trip": "nullif(id, 5)",
    }
    tables = {
        name: spark.range(ROWS).selectExpr(f"string({key_expr}) AS event_sk")
        for name, key_expr in key_exprs.items()
    }
    violations_df = integrity.event_keys(tables)
    assert set(to_sorted_tuples(violations_df)) == {
        ("0", "fact_boarding", 2),
        (None, "fact_trip", 1),
    }
    assert (
        sum(
            s.rows
            for df in (*materialized_dfs, violations_df)
            for s in collect_shuffles(df)
        )
        < ROWS / 5
    )
