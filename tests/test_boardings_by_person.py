"""Test the per-person sort of boardings shared by transfers, mode combinations and features."""

import hashlib
from collections import Counter
from itertools import pairwise

import pytest

from farehouse.gold.transfers import inferred_transfers
from farehouse.operators.ordered import MIN_GROUP_ROWS_SETTING
from farehouse.silver.timelines import boardings_by_person
from farehouse.storage.scratch import materialize
from farehouse.storage.table import Table
from tests.support.reads import count_rows_read
from tests.support.tables import to_sorted_tuples

ROWS, BUSY = 3000, 900
OPERATORS = ("AM", "TM", "TU")


@pytest.mark.parametrize("most_uncut", [20, ROWS])
def test_timestamp_ties_are_broken_by_event_key(spark, most_uncut):
    session = spark.newSession()
    session.conf.set(MIN_GROUP_ROWS_SETTING, str(most_uncut))
    # Synthetic boardings in groups of three; every other group has tied timestamps. One person is a hot key.
    events_df = session.range(ROWS).selectExpr(
        f"left(md5(string(IF(id < {BUSY}, -1, id DIV 3))), 20) AS person_id",
        "timestampadd(SECOND, IF(id % 6 < 3, id - id % 3, id), timestamp_ntz'2025-03-01') ts_local",
        "md5(string(id)) AS event_sk",
        f"array{OPERATORS}[int(id % 3)] AS operator_code",
    )
    sorted_events = sorted(
        (
            -1 if n < BUSY else n // 3,
            n - n % 3 if n % 6 < 3 else n,
            hashlib.md5(str(n).encode()).hexdigest(),
            OPERATORS[n % 3],
        )
        for n in range(ROWS)
    )
    expected_counts = Counter(
        (a[3], b[3])
        for a, b in pairwise(sorted_events)
        if a[0] == b[0] and a[3] != b[3]
    )
    transfers_df = inferred_transfers(events_df)
    assert to_sorted_tuples(
        transfers_df, "from_operator", "to_operator", "transfers"
    ) == sorted((*pair, count) for pair, count in expected_counts.items())


@pytest.mark.parametrize(("busy_person", "tied_rows"), [("'ff'", 6), ("NULL", 0)])
def test_hot_keys_and_timestamp_ties_share_one_event_scan(
    spark, busy_person, tied_rows
):
    session, num_rows = spark.newSession(), 30_000
    session.conf.set(MIN_GROUP_ROWS_SETTING, "20")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    # Synthetic boardings in groups of three; the last few share a timestamp. Hot key rows are duplicated.
    ids_df = session.range(0, num_rows, 1, 1).selectExpr(
        "IF(id < 3000, id DIV 2, id) AS id"
    )
    seconds_expr = f"least(id, {num_rows - tied_rows})"
    events_df = materialize(
        ids_df.selectExpr(
            f"IF(id < 3000, {busy_person}, md5(string(id DIV 3))) AS person_id",
            f"timestampadd(SECOND, {seconds_expr}, timestamp_ntz'2025-03-01') AS ts_local",
            "md5(string(id)) AS event_sk",
            f"array{OPERATORS}[int(id % 3)] AS operator_code",
        )
    )
    results = []
    rows_read = count_rows_read(
        session, lambda: results.append(boardings_by_person(events_df))
    )
    # Four scans: count, sample, sort, and filter for the rows that are handled separately.
    assert rows_read // num_rows == 4
    prev_operator_expr = (
        "lag(operator_code) OVER (PARTITION BY person_id ORDER BY ts_local, event_sk)"
    )
    expected_df = events_df.selectExpr(
        "unhex(person_id)", f"nullif({prev_operator_expr}, operator_code)"
    )
    assert to_sorted_tuples(
        results[0], "person_id", "from_operator"
    ) == to_sorted_tuples(expected_df)
