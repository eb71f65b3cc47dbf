"""Tests for the shuffle cost of ordering each person's boardings by time."""

import pytest

from farehouse.gold import transfers
from farehouse.storage.scratch import materialize
from tests.support.shuffles import collect_shuffles

ROWS = 3000


@pytest.fixture(scope="module")
def boardings(odd):
    """Synthetic boardings ten minutes apart, alternating operators; one person has 20% of the rows."""
    return materialize(
        odd.spark.range(ROWS).selectExpr(
            f"left(md5(string(IF(id < {ROWS // 5}, -1, id DIV 2))), 20) AS person_id",
            "timestampadd(MINUTE, id * 10, timestamp_ntz'2025-03-01 00:00:00') AS ts_local",
            "md5(string(id)) AS event_sk",
            "IF(id % 2 = 0, 'TM', 'TU') AS operator_code",
            "id % 7 AS zone_id",
            "cast(1 AS decimal(10,2)) AS amount",
        )
    )


def test_transfers_shuffle_hash_keys_as_binary(boardings):
    transfers_df = transfers.inferred_transfers(boardings)
    key_types = {
        s.columns.get(name)
        for s in collect_shuffles(transfers_df)
        for name in ("person_id", "event_sk")
    }
    assert key_types - {None} == {"binary"}
    assert sum(row.transfers for row in transfers_df.collect()) == 599 + 1200


def test_linked_journeys_shuffle_non_skewed_riders_once(boardings):
    journeys_df = transfers.build_linked_journeys(boardings)
    assert sum(shuffle.rows for shuffle in collect_shuffles(journeys_df)) < ROWS * 1.1
    assert sorted(row.legs for row in journeys_df.collect()) == [2] * 1200 + [600]
