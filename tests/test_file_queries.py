"""Tests for source file queries against a line-by-line Python reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from farehouse.queries import ingest, profiling
from farehouse.sources import specs
from tests.support import by_hand

QUERIES = [
    ingest.ingest_crash_recovery,
    ingest.ingest_file_deliveries,
    ingest.ingest_bus_csv,
    ingest.ingest_rail_jsonl,
    ingest.ingest_registry_changes,
    ingest.ingest_station_catalogs,
    ingest.publish_file_messages,
    ingest.reconcile_sources,
    ingest.restore_lost_lines,
    ingest.retention_purge,
    profiling.file_inventory,
    profiling.json_path_profile,
    profiling.json_schema_drift,
    profiling.semantic_column_probe,
]


def _get_source_files(data, source_name):
    return [
        file
        for file in data.tables["source_files"]
        if file["source_name"] == source_name
    ]


def test_ingest_reports_status_and_counts_per_file(data):
    expected = []
    for file in by_hand.expected_deliveries(data.tables, specs.FILE_SOURCES):
        total = len(file["rows"])
        malformed = sum(bool(row["reason"]) for row in file["rows"])
        counts = {
            "lines_read": total,
            "rows_written": total - malformed,
            "rows_malformed": malformed,
        }
        expected.append(file | counts)
    assert {file["status"] for file in expected} == {"OK", "SKIPPED", "FAILED"}
    data.assert_result(ingest.ingest_file_deliveries, expected)


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (ingest.ingest_bus_csv, specs.BUS),
        (ingest.ingest_registry_changes, specs.REGISTRY),
    ],
)
def test_every_csv_line_is_stored(data, query, source):
    data.assert_result(query, by_hand.expected_loaded_rows(data.tables, source))


def test_every_json_line_is_stored(data):
    expected = [
        row
        | {
            f"{gate}_{name}": (row[f"{gate}_point"] or {}).get(name)
            for gate in ("entry", "exit")
            for name in ("station", "ts")
        }
        for row in by_hand.expected_loaded_rows(data.tables, specs.RAIL)
    ]
    data.assert_result(ingest.ingest_rail_jsonl, expected)


def test_station_catalogs_are_normalized_to_common_schema(data):
    files = [
        f
        for f in by_hand.expected_deliveries(data.tables, specs.CATALOGS)
        if f["status"] == "OK"
    ]
    latest_received_at = {file["source_name"]: file["received_at"] for file in files}
    expected = [
        dict.fromkeys(specs.CATALOG_COLUMNS)
        | row
        | {"is_latest": row["_ingested_at"] == latest_received_at[row["source_name"]]}
        for file in files
        for row in file["rows"]
        if not row["reason"]
    ]
    data.assert_result(ingest.ingest_station_catalogs, expected)


def test_crash_recovery_matches_uninterrupted_load(data):
    hashes_by_partition = defaultdict(list)
    for row in by_hand.expected_loaded_rows(data.tables, *specs.FILE_SOURCES):
        hashes_by_partition[
            row["source_name"], row["partition_day"] or "malformed"
        ].append(row["_file_hash"])
    expected = [
        {"source_name": name, "partition_day": day, "file_count": len(set(file_hashes))}
        | dict.fromkeys(["row_count", "distinct_lines"], len(file_hashes))
        for (name, day), file_hashes in hashes_by_partition.items()
    ]
    data.assert_result(ingest.ingest_crash_recovery, expected)


def test_every_data_line_is_published_as_message(data):
    expected = [
        {
            "topic": row["source_name"],
            "file_hash": row["_file_hash"],
            "line_number": row["_source_line_number"],
            "source_file": row["_source_file"],
            "msg_key": row.get("tarjeta") or row.get("user_hash"),
            "msg_value": row["line"],
        }
        for row in by_hand.expected_loaded_rows(data.tables, *specs.STREAMING_SOURCES)
    ]
    data.assert_result(ingest.publish_file_messages, expected)


def test_source_files_are_reconciled_with_bronze_rows(data):
    count_columns = [
        "source_lines",
        "bronze_rows",
        "malformed_rows",
        "difference",
        "technical_duplicates",
    ]
    malformed_counts = Counter(
        (r["source_name"], r["_file_hash"]) for r in data.tables["malformed_lines"]
    )
    expected = []
    for name, source in specs.SOURCES.items():
        code = source.operator_code
        bronze_rows = [
            row
            for row in data.tables[source.table]
            if row.get("operator_code", code) == code
        ]
        bronze_counts = Counter(row["_file_hash"] for row in bronze_rows)
        contents = {file["file_content"] for file in _get_source_files(data, name)}
        results = [] if contents else [("", [None] * 5, "SIN_ORIGEN")]
        for content in contents:
            digest = hashlib.sha256(content).hexdigest()
            line_count = len(by_hand.split_byte_lines(content)[source.is_csv :])
            loaded_count = bronze_counts[digest] + malformed_counts[name, digest]
            status = (
                "OK"
                if loaded_count == line_count
                else "DESCUADRE" if loaded_count else "NO_INGERIDO"
            )
            counts = [
                line_count,
                bronze_counts[digest],
                malformed_counts[name, digest],
                line_count - loaded_count,
                0,
            ]
            results.append((digest, counts, status))
        expected += [
            dict(zip(count_columns, counts, strict=True))
            | {"source_name": name, "file_hash": digest, "status": status}
            for digest, counts, status in results
        ]
    data.assert_result(ingest.reconcile_sources, expected)


def test_missing_lines_of_committed_files_are_restored(data):
    load_times = defaultdict(list)
    stored_lines = defaultdict(list)
    for row in data.tables["ingest_log"]:
        if row["status"] == "OK":
            load_times[row["source_name"], row["file_hash"]].append(row["started_at"])
    for name, source in specs.SOURCES.items():
        for row in data.tables[source.table]:
            if row.get("operator_code", source.operator_code) == source.operator_code:
                stored_lines[name, row["_file_hash"]].append(
                    (row["_source_line_number"], False)
                )
    for row in data.tables["malformed_lines"]:
        stored_lines[row["source_name"], row["_file_hash"]].append(
            (row["_source_line_number"], True)
        )

    expected = {}
    for file in data.tables["source_files"]:
        file_key = file["source_name"], hashlib.sha256(file["file_content"]).hexdigest()
        if file_key in load_times and (
            source := specs.SOURCES.get(file["source_name"])
        ):
            lines = list(enumerate(by_hand.split_text_lines(file["file_content"]), 1))[
                source.is_csv :
            ]
            existing = dict(stored_lines[file_key])
            missing = [
                (n, by_hand.is_malformed(source, text))
                for n, text in lines
                if n not in existing
            ]
            restored_counts = Counter(is_malformed for _, is_malformed in missing)
            final_counts = restored_counts + Counter(
                is_malformed for _, is_malformed in stored_lines[file_key]
            )
            expected[file_key] = {
                "source_name": source.name,
                "file_hash": file_key[1],
                "loaded_at": min(load_times[file_key]),
                "source_lines": len(lines),
                "rows_restored": restored_counts[False],
                "malformed_restored": restored_counts[True],
                "first_lost_line": missing[0][0] if missing else None,
                "bronze_after": final_counts[False],
                "malformed_after": final_counts[True],
            }
    assert any(file["first_lost_line"] for file in expected.values())
    data.assert_result(ingest.restore_lost_lines, list(expected.values()))


def test_column_role_profile_counts_values_and_invalid_keys(data):
    rider_key_pattern = re.compile(
        " *(TC-[0-9]{8}|[0-9]{10}|MR[0-9]{7}|[0-9a-f]{12}) *"
    )
    profiles = data.rows(profiling.semantic_column_probe)
    key_columns = {
        (r["source_name"], r["column_name"])
        for r in profiles
        if r["role"] == "rider_key"
    }
    assert key_columns == {(feed.name, feed.key_column) for feed in specs.FEEDS}
    for row in profiles:
        values = data.tables[row["source_name"]]
        for name in row["column_name"].split("."):
            values = [value[name] for value in values if value[name] is not None]
        lengths = sorted(map(len, values))
        assert (row["value_count"], row["distinct_values"]) == (
            len(values),
            len(set(values)),
        )
        assert (row["min_length"], row["max_length"]) == (lengths[0], lengths[-1])
        if row["role"] == "rider_key":
            assert row["misfit_count"] == sum(
                not rider_key_pattern.fullmatch(value) for value in values
            )


def test_purge_removes_exactly_the_expired_partitions(data):
    expected = []
    for name in [*(feed.name for feed in specs.FEEDS), "malformed_lines"]:
        days = [
            by_hand.get_event_day(name, row) or str(row["_ingested_at"].date())
            for row in data.tables[name]
        ]
        expired = [day for day in days if day < "2025-04-01"]
        expected.append(
            {
                "table_name": name,
                "rows_before": len(days),
                "rows_purged": len(expired),
                "days_purged": len(set(expired)),
                "rows_kept": len(days) - len(expired),
                "oldest_kept_day": min(set(days) - set(expired), default=None),
            }
        )
    data.assert_result(ingest.retention_purge, expected)


def test_inventory_describes_every_file(data):
    delimiters = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}
    expected = []
    for file in data.tables["source_files"]:
        content = file["file_content"]
        lines = by_hand.split_text_lines(content)
        layout = dict.fromkeys(["delimiter_name", "header_fields", "wrong_width_lines"])
        if lines and file["source_name"] != "rail_trips":
            name = max(delimiters, key=lambda name: lines[0].count(delimiters[name]))
            field_counts = [
                len(by_hand.split_fields(line, delimiters[name])) if line else 0
                for line in lines
            ]
            mismatch_count = len(field_counts) - field_counts.count(field_counts[0])
            layout = dict(
                zip(layout, [name, field_counts[0], mismatch_count], strict=True)
            )
        metadata = {
            "size_bytes": len(content),
            "file_hash": hashlib.sha256(content).hexdigest(),
            "has_bom": content.startswith(b"\xef\xbb\xbf"),
            "line_count": len(lines),
            "non_utf8_lines": sum(
                not by_hand.is_utf8(raw) for raw in by_hand.split_byte_lines(content)
            ),
        }
        expected.append(file | metadata | layout)
    data.assert_result(profiling.file_inventory, expected)


def _parse_rail_records(data):
    for file in _get_source_files(data, "rail_trips"):
        for line in by_hand.split_text_lines(file["file_content"]):
            try:
                record = by_hand.parse_strict_json(line)
            except ValueError:
                continue
            if isinstance(record, dict):
                yield file, record


def _iter_json_paths(value, path=None):
    if isinstance(value, dict):
        for name, member in value.items():
            yield from _iter_json_paths(
                member, name if path is None else f"{path}.{name}"
            )
        return
    json_types = {
        "str": "string",
        "int": "integer",
        "bool": "boolean",
        "NoneType": "null",
    }
    yield path, json_types.get(type(value).__name__, type(value).__name__)
    for element in value if isinstance(value, list) else []:
        yield from _iter_json_paths(element, f"{path}[]")


def test_json_paths_are_counted_at_any_depth(data):
    declared_paths = "trip_id card fare_gtq duration_s entry exit".split()
    declared_paths += "entry.station entry.ts exit.station exit.ts".split()
    records = [record for _, record in _parse_rail_records(data)]
    occurrences_by_path = defaultdict(list)
    for i, record in enumerate(records):
        for path, json_type in _iter_json_paths(record):
            occurrences_by_path[path].append((i, json_type))
    expected = [
        {
            "json_path": path,
            "value_count": len(occurrences),
            "record_count": len(dict(occurrences)),
            "presence_pct": 100 * len(dict(occurrences)) / len(records),
            "value_types": ",".join(
                sorted({json_type for _, json_type in occurrences})
            ),
            "depth": path.count("."),
            "is_expected": path in declared_paths,
        }
        for path, occurrences in occurrences_by_path.items()
    ]
    data.assert_result(profiling.json_path_profile, expected)


def test_schema_drift_reports_undeclared_fields_with_file_stats(data):
    files_by_field = defaultdict(list)
    for file, record in _parse_rail_records(data):
        gates = {
            gate: record[gate]
            for gate in ("entry", "exit")
            if record.get(gate) is not None
        }
        if all(isinstance(point, dict) for point in gates.values()):
            undeclared = set(record) - {
                "trip_id",
                "card",
                "fare_gtq",
                "duration_s",
                "entry",
                "exit",
            }
            undeclared |= {
                f"{g}.{name}"
                for g in gates
                for name in set(gates[g]) - {"station", "ts"}
            }
            for name in undeclared:
                files_by_field[name].append(file)
    expected = [
        {
            "field_name": name,
            "record_count": len(files),
            "file_count": len({file["file_id"] for file in files}),
            "first_received": min(file["received_at"] for file in files),
            "last_received": max(file["received_at"] for file in files),
        }
        for name, files in files_by_field.items()
    ]
    data.assert_result(profiling.json_schema_drift, expected)
