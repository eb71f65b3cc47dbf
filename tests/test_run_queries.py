"""End-to-end query tests against expected results computed in SQL and plain Python."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from farehouse.queries import silver, sql
from farehouse.sources.specs import FEEDS
from tests.support import by_hand


def _index_by_table(rows: list[dict], column: str) -> dict:
    return {row["table_name"]: row[column] for row in rows}


def test_quarantine_preserves_original_rejected_rows(data):
    rules_by_origin = {
        by_hand.origin(row): row["reject_rules"] for row in data.sql("row_verdicts")
    }
    source_rows = {
        by_hand.origin(row | {"source_name": feed.name}): row
        for feed in FEEDS
        for row in data.tables[feed.name]
    }
    quarantined = data.rows(silver.quarantine_rows)
    assert Counter(map(by_hand.origin, quarantined)) == Counter(
        filter(rules_by_origin.get, rules_by_origin)
    )
    for row in quarantined:
        origin = by_hand.origin(row)
        original_row = json.loads(row["original_row"])
        original_row["_ingested_at"] = datetime.fromisoformat(
            original_row["_ingested_at"]
        )
        assert original_row == source_rows[origin]
        assert row["reject_rules"] == rules_by_origin[origin]
        assert (
            row["main_rule"] == rules_by_origin[origin].split(",")[0]
            and row["description"]
        )
        assert (
            row["quarantine_sk"]
            == hashlib.md5(":".join(map(str, origin)).encode()).hexdigest()
        )


def test_quarantined_rows_are_counted_by_main_rule(data):
    file_hashes_by_reason = defaultdict(list)
    for row in data.rows(silver.quarantine_rows):
        file_hashes_by_reason[
            row["source_name"], row["main_rule"], row["description"]
        ].append(row["_file_hash"])
    expected = [
        dict(zip(["source_name", "main_rule", "description"], reason, strict=True))
        | {"row_count": len(hashes), "file_count": len(set(hashes))}
        for reason, hashes in file_hashes_by_reason.items()
    ]
    data.assert_result(silver.quarantine_by_reason, expected)
