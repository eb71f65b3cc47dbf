"""Tests that the identity placebo test joins only the boardings it reassigns to other riders."""

from farehouse.reports import riders
from tests.support.tables import to_sorted_tuples


def test_brt_boardings_are_excluded_from_placebo_join(spark, monkeypatch):
    joined_counts, original_lookup = [], riders.lookup

    def lookup_spy(rows, table, keys):
        joined_counts.extend(to_sorted_tuples(rows.groupBy("operator_code").count()))
        return original_lookup(rows, table, keys)

    monkeypatch.setattr(riders, "lookup", lookup_spy)
    # Synthetic riders: each transfers between operators once, each on a different day.
    boardings_df = spark.range(20).selectExpr(
        "left(md5(string(id DIV 2)), 20) AS person_id",
        "make_timestamp_ntz(2025, 3, int(id DIV 2 + 1), 8, int(id % 2), 0) AS ts_local",
        "md5(string(id)) AS event_sk",
        "IF(id % 2 = 0, 'TM', 'TU') AS operator_code",
    )
    assert to_sorted_tuples(riders.identity_placebo_test(boardings_df)) == [
        (10, 10, 0, None)
    ]
    assert joined_counts == [("TU", 10)]
