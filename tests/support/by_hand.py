"""Pure-Python, line-by-line reference implementation of the Spark file and message ingestion jobs."""

from __future__ import annotations

import hashlib
import json
import re
from datetime import datetime
from operator import itemgetter

from farehouse.sources.specs import SOURCES, STREAMING_SOURCES, Source

Tables = dict[str, list[dict]]


def split_byte_lines(content: bytes) -> list[bytes]:
    lines = content.removeprefix(b"\xef\xbb\xbf").split(b"\n")
    return [line.rstrip(b"\r") for line in (lines if lines[-1] else lines[:-1])]


def split_text_lines(content: bytes) -> list[str]:
    return [line.decode(errors="replace") for line in split_byte_lines(content)]


def is_utf8(data: bytes) -> bool:
    return data.decode(errors="replace").encode() == data


def split_fields(line: str, delimiter: str = ",") -> list[str]:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closing" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == '"' and state in ("start", "closing"):
            fields[-1] += '"' if state == "closing" else ""
            state = "quoted"
        elif character == delimiter:
            fields.append("")
            state = "start"
        else:
            fields[-1] += character
            state = "plain"
    return fields


def _parse_csv_row(source: Source, line: str) -> dict:
    values = split_fields(line)
    if not line or len(values) != len(source.columns):
        return {"reason": "field_count" if line else "empty_line", "raw_line": line}
    return {
        name: value or None for name, value in zip(source.columns, values, strict=True)
    }


def parse_strict_json(line: str, **number_parsers):
    return json.loads(line, parse_constant=int, **number_parsers)


def _parse_json_row(line: str) -> dict:
    def stringify_bool(value):
        return json.dumps(value) if isinstance(value, bool) else value

    try:
        trip = parse_strict_json(line, parse_int=str, parse_float=str)
    except ValueError:
        return {"reason": "invalid_json" if line.strip() else "empty_line"}
    if type(trip) is not dict:
        return {"reason": "not_object"}
    row = {
        name: stringify_bool(trip.get(name))
        for name in ("trip_id", "card", "fare_gtq", "duration_s")
    }
    for gate in ("entry", "exit"):
        match trip.get(gate):
            case dict(point):
                row[f"{gate}_point"] = {
                    name: stringify_bool(point.get(name)) for name in ("station", "ts")
                }
            case None:
                pass
            case _:
                return {"reason": "bad_point"}
    return row


def is_malformed(source: Source, line: str) -> bool:
    return bool(
        (_parse_csv_row(source, line) if source.is_csv else _parse_json_row(line)).get(
            "reason"
        )
    )


def get_event_day(source_name: str, row: dict) -> str | None:
    """Return the day partition derived from the row's event time, or None if no date is found."""
    if source_name == "bus_transactions":
        date_match = re.match(r" *(\d\d)/(\d\d)/(\d{4})", row["fecha"] or "", re.ASCII)
        return date_match and "-".join(reversed(date_match.groups()))
    entry = row.get("entry_point") or {}
    event_time = row.get("fecha_hora") or row.get("timestamp_utc") or entry.get("ts")
    date_match = re.match(r" *(\d{4}-\d\d-\d\d)", event_time or "", re.ASCII)
    return date_match and date_match[1]


def _stored(source: Source, parsed: dict, loaded_at: datetime) -> dict:
    columns = [
        *source.columns,
        "reason",
        "raw_line",
        "partition_day",
        "default_partition",
    ]
    row = (
        dict.fromkeys(columns)
        | parsed
        | {"source_name": source.name, "_ingested_at": loaded_at}
    )
    if not row["reason"]:
        day = get_event_day(source.name, row)
        row |= {
            "partition_day": day or str(loaded_at.date()),
            "default_partition": not day,
        }
    return row


def expected_deliveries(tables: Tables, sources: tuple[Source, ...]) -> list[dict]:
    """Return the sources' files with their ``file_hash``, ``status`` and, if OK, ingested ``rows``."""
    ingested_files = {
        (r["source_name"], r["file_hash"])
        for r in tables["ingest_log"]
        if r["status"] == "OK"
    }
    deliveries = []
    for file in sorted(
        tables["source_files"], key=lambda f: (f["received_at"], f["file_id"])
    ):
        source = SOURCES.get(file["source_name"])
        if source not in sources:
            continue
        file_hash = hashlib.sha256(file["file_content"]).hexdigest()
        lines = list(enumerate(split_text_lines(file["file_content"]), start=1))
        status = "SKIPPED" if (source.name, file_hash) in ingested_files else "OK"
        if status == "OK" and source.is_csv:
            header = (
                [name.strip(" ").lower() for name in split_fields(lines.pop(0)[1])]
                if lines
                else []
            )
            status = "OK" if header == list(source.declared_header) else "FAILED"
        rows = []
        if status == "OK":
            ingested_files.add((source.name, file_hash))
            for line_number, line in lines:
                parsed = (
                    _parse_csv_row(source, line)
                    if source.is_csv
                    else _parse_json_row(line)
                )
                parsed |= {} if source.is_csv else {"raw_line": line}
                lineage = {
                    "_file_hash": file_hash,
                    "_source_line_number": line_number,
                    "line": line,
                }
                lineage |= {
                    "_source_file": file["file_name"],
                    "operator_code": source.operator_code,
                }
                rows.append(_stored(source, parsed, file["received_at"]) | lineage)
        deliveries.append(
            file | {"file_hash": file_hash, "status": status, "rows": rows}
        )
    return deliveries


def expected_loaded_rows(tables: Tables, *sources: Source) -> list[dict]:
    return [
        row for file in expected_deliveries(tables, sources) for row in file["rows"]
    ]


def origin(row: dict) -> tuple | None:
    key = row["source_name"], row["_file_hash"], row["_source_line_number"]
    return None if None in key else key


def get_stored_origins(tables: Tables) -> set[tuple]:
    rows = [
        row | {"source_name": source.name}
        for source in STREAMING_SOURCES
        for row in tables[source.name]
    ]
    return set(map(origin, rows + tables["malformed_lines"]))


def expected_stream_rows(
    tables: Tables, loaded_at: datetime, seen_origins: set[tuple]
) -> list[dict]:
    """Return a row per message in the two streaming topics, flagging duplicates with ``is_repeat``."""
    seen_origins, rows = set(seen_origins), []
    sorted_messages = sorted(
        tables["topic_messages"], key=itemgetter("msg_offset", "topic_partition")
    )
    for message in sorted_messages:
        source = SOURCES.get(message["topic"])
        if source not in STREAMING_SOURCES:
            continue
        value = message["msg_value"] or b""
        parsed = (
            _parse_csv_row(source, value.decode())
            if is_utf8(value)
            else {"reason": "not_utf8"}
        )
        headers = {
            header["key"]: header["value"] for header in message["headers"] or []
        }
        file_hash = headers.get("file_hash")
        line = headers.get("line")
        row = message | _stored(source, parsed, loaded_at)
        row["_file_hash"] = file_hash.decode() if file_hash else None
        row["_source_line_number"] = int(line) if line and line.isdigit() else None
        rows.append(
            row | {"is_repeat": origin(row) is not None and origin(row) in seen_origins}
        )
        seen_origins.add(origin(row))
    return rows


def expected_tables_after_full_load(tables: Tables, loaded_at: datetime) -> Tables:
    """Return the expected tables after ingesting all files and messages."""
    lake = {name: list(rows) for name, rows in tables.items()}
    new_rows = []
    for file in expected_deliveries(
        tables, tuple(set(SOURCES.values()) - set(STREAMING_SOURCES))
    ):
        source = SOURCES[file["source_name"]]
        for name in (source.table, "malformed_lines") if file["status"] == "OK" else ():
            lake[name] = [
                row
                for row in lake[name]
                if (row["_file_hash"], row.get("source_name", source.name))
                != (file["file_hash"], source.name)
            ]
        new_rows += file["rows"]

    seen_origins = get_stored_origins(tables)
    for row in expected_stream_rows(
        tables, loaded_at, seen_origins
    ) + expected_loaded_rows(tables, *STREAMING_SOURCES):
        if origin(row) and origin(row) not in seen_origins:
            seen_origins.add(origin(row))
            new_rows.append(row | {"_ingested_at": loaded_at})
    for row in new_rows:
        lake[
            "malformed_lines" if row["reason"] else SOURCES[row["source_name"]].table
        ].append(row)
    return lake
