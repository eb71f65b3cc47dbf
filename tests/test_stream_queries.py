"""Tests comparing the streaming queries with a per-message Python reference implementation."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from farehouse.queries import streams
from farehouse.queries.common import REPLAY_LOAD_TIME
from tests.support import by_hand
from tests.support.tables import make_lineage, run_sql, write_input_tables

QUERIES = [
    streams.stream_ingest,
    streams.stream_restart_exactly_once,
    streams.compact_bronze,
    streams.stream_hourly_demand,
    streams.stream_double_reads,
]


@pytest.fixture(scope="module")
def messages(data):
    return by_hand.expected_stream_rows(
        data.tables, REPLAY_LOAD_TIME, by_hand.get_stored_origins(data.tables)
    )


@pytest.fixture(scope="module")
def staged_messages(data, messages, tmp_path_factory):
    """All well-formed messages, cast and validated by the staging SQL."""
    feeds = defaultdict(
        list, {name: data.tables[name] for name in ("station_catalog", "zones")}
    )
    for line_number, row in enumerate(messages):
        if not row["reason"]:
            feeds[row["topic"]].append(
                row | make_lineage(line_number, loaded_at=REPLAY_LOAD_TIME)
            )
    folder = write_input_tables(tmp_path_factory.mktemp("messages"), feeds)
    return run_sql(folder, "staged_events").to_pylist()


def test_stream_ingest_deduplicates_by_origin(data, messages):
    source_columns = {
        "event_id": ("validacion_id", "boarding_id"),
        "rider_key": ("tarjeta", "user_hash"),
        "station_id": ("estacion_id", "station_code"),
        "line_name": ("linea", "axis"),
        "event_time": ("fecha_hora", "timestamp_utc"),
        "amount": ("tarifa", "fare"),
        "detail": ("tipo", "cabin_number"),
    }
    expected = [
        row
        | {"file_hash": row["_file_hash"], "line_number": row["_source_line_number"]}
        | {
            name: row.get(brt_col, row.get(cable_col))
            for name, (brt_col, cable_col) in source_columns.items()
        }
        for row in messages
        if not row["is_repeat"]
    ]
    assert len(expected) < len(messages)
    data.assert_result(streams.stream_ingest, expected)


def test_restart_after_crash_processes_messages_exactly_once(data, messages):
    rows_by_partition = defaultdict(list)
    for row in messages:
        rows_by_partition[row["topic"], row["topic_partition"]].append(row)
    expected = []
    for rows in rows_by_partition.values():
        unique_rows = [row for row in rows if not row["is_repeat"]]
        counts = {
            "consumed": len(rows),
            "written": sum(not row["reason"] for row in unique_rows),
            "malformed": sum(bool(row["reason"]) for row in unique_rows),
            "repeated": len(rows) - len(unique_rows),
            "default_partition_rows": sum(
                bool(row["default_partition"]) for row in unique_rows
            ),
            "last_offset": max(row["msg_offset"] for row in rows),
        }
        expected.append(rows[0] | counts)
    data.assert_result(streams.stream_restart_exactly_once, expected)


def test_compaction_writes_one_file_per_small_partition_and_preserves_rows(
    data, messages
):
    expected_counts = Counter(
        (row["topic"], row["partition_day"])
        for row in messages
        if not row["is_repeat"] and not row["reason"]
    )
    daily_stats = data.rows(streams.compact_bronze)
    assert {
        (day["topic"], day["partition_day"]): day["rows_before"] for day in daily_stats
    } == expected_counts
    assert all(
        day["rows_after"] == day["rows_before"] and day["files_after"] == 1
        for day in daily_stats
    )
    assert any(day["files_before"] > 1 for day in daily_stats)


def test_hourly_demand_counts_distinct_records_by_event_time(data, staged_messages):
    zone_by_station = {
        (s["operator_code"], s["station_id"]): s["zone_id"]
        for s in data.sql("dim_station")
    }
    dedup_columns = (
        "operator_code",
        "station_id",
        "ts_local",
        "amount",
        "event_id",
        "rider_key",
    )
    distinct_records = {
        tuple(row[name] for name in dedup_columns)
        for row in staged_messages
        if not row["reject_rules"] or row["reject_rules"].startswith("duplicado")
    }
    amounts_by_group = defaultdict(list)
    for operator_code, station_id, event_time, amount, *_ in distinct_records:
        hour = event_time.replace(minute=0, second=0)
        amounts_by_group[
            hour, operator_code, zone_by_station.get((operator_code, station_id), -1)
        ].append(amount)
    expected = [
        {"hour_start": hour, "operator_code": operator_code, "zone_id": zone_id}
        | {"boardings": len(amounts), "amount": sum(amounts)}
        for (hour, operator_code, zone_id), amounts in amounts_by_group.items()
    ]
    data.assert_result(streams.stream_hourly_demand, expected)


def test_double_reads_are_detected_across_micro_batches(data, staged_messages):
    columns = ("rider_key", "station_id", "ts_local", "event_id")
    reads = {
        tuple(row[name] for name in columns)
        for row in staged_messages
        if row["operator_code"] == "TM" and "llave" not in row["reject_rules"]
    }
    expected = [
        dict(zip(columns, current, strict=True))
        | {
            "previous_event_id": previous[3],
            "gap_s": (current[2] - previous[2]).seconds,
        }
        for previous, current in pairwise(
            sorted(read for read in reads if None not in read)
        )
        if previous[:2] == current[:2] and previous[3] != current[3]
        if current[2] - previous[2] <= timedelta(seconds=60)
    ]
    data.assert_result(streams.stream_double_reads, expected)
