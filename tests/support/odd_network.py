"""Generate a small transit network dataset full of edge cases and invalid data.

All cards, stations and malformed lines are synthetic. The data is skewed: one card accounts for about
a third of the rows, and one group of exact duplicates makes up a quarter of the turnstile reads.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import date, datetime, timedelta

from farehouse.sources.specs import SOURCES
from tests.support.tables import make_lineage

EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "2.005",
    "-0.001",
    "-1",
    "1e2",
    "1.5E-1",
    "+3",
    " 4 ",
    "\t5",
    "7\n",
]
EDGE_CASE_NUMBERS += [
    "NaN",
    "Infinity",
    "99999999.995",
    "2147483648",
    "７",
    "1,5",
    "0x10",
    "1d",
    "112.5",
]
EDGE_CASE_TIMES = [
    "24:00:00",
    "23:59:60",
    "7:5:9",
    "07:05",
    "02:30:00",
    "00:00:10",
    "23:59:50",
]
EDGE_CASE_ZONES = [
    None,
    "",
    " ",
    "Z123",
    "z--1",
    "zona - 08",
    " ZONE\t6 ",
    "Z00",
    "N/A",
    "Nowhere",
]
ZONE_LABELS = ["Zona 1", "z-06", "Zone 8", "Z12", "PEÑALUMA", "Peñaluma", "zona 3"]
EDGE_CASE_JSON = [
    "",
    " \t",
    "null",
    '"text"',
    "[{}]",
    "{}",
    '{"trip_id": 1}{"trip_id": 2}',
    '{"trip_id": 3,}',
    "{'trip_id': 4}",
    '{"trip_id": NaN}',
    '{"trip_id": 05}',
    '{"trip_id": 6, "entry": "gate"}',
    '{"trip_id": 7, "exit": [1], "exit": null, "fare_gtq": 1, "fare_gtq": 2.50}',
    '{"trip_id": true, "card": "MR\\u0030000001", "fare_gtq": -1E+2, "duration_s": -0}',
    '{"trip_id": 8, "entry": {"ts": " 2025-13-45", "gate": {"a": [[1, 2.0], {"b": null}]}}}',
    '{"trip_id": 9, "Card": "x", "a.b": {"c": {}}, "tags": []}',
]
EDGE_CASE_CSV = ["", " ", ",,,,,,", '"a,b', 'a"b,"c""d","e"f"g,"",5,6,7']
EDGE_CASE_CSV += ["1,2,3,4,5,6,7,8", '1,2,3,4,5,6,"7,']
EDGE_CASE_CSV += [
    "a\rb,2,3,4,5,6,7\r",
    "1,2,3,4,5,6, ",
    '1,2,3,4,5,6,"""',
    "x" * 20_000,
]

_START = datetime(2025, 3, 8)
_KEY_FORMATS = {"TM": "TC-{:08d}", "TU": "{:010d}", "MR": "MR{:07d}"}


class EdgeCaseNetwork:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._next_id = 0

    def tables(self) -> dict[str, list[dict]]:
        row_factories = {
            "brt_validations": self._validation,
            "bus_transactions": self._payment,
            "cable_boardings": self._boarding,
            "rail_trips": self._trip,
            "registry_log": self._change,
        }
        tables = {
            name: self._feed(name, make_row) for name, make_row in row_factories.items()
        }
        duplicated_row = tables["brt_validations"][0]
        tables["brt_validations"] += [
            duplicated_row | make_lineage(n, "copies") for n in range(2, 150)
        ]
        tables |= {
            "zones": self._zones(),
            "holidays": self._holidays(),
            "station_catalog": self._catalog(),
            "source_files": self._files(row_factories),
            "topic_messages": self._messages(row_factories),
        }
        return self._with_earlier_loads(tables)

    def _sometimes(self, default, *alternatives, rate: float = 0.08):
        return (
            self._random.choice(alternatives)
            if self._random.random() < rate
            else default
        )

    def _event_id(self) -> str | None:
        self._next_id += 1
        recent_id = str(self._random.randint(max(self._next_id - 99, 0), self._next_id))
        return self._sometimes(
            str(self._next_id), None, "", recent_id, f" {recent_id} "
        )

    def _key(self, operator_code: str) -> str | None:
        card_number = self._sometimes(self._random.randint(1, 40), 777, rate=0.35)
        if operator_code == "AM":
            key = hashlib.md5(f"TC-{card_number * 3:08d}".encode()).hexdigest()[:12]
        else:
            key = _KEY_FORMATS[operator_code].format(card_number)
        edge_cases = [None, "", f" {key}  ", f"{key}\n", key.swapcase(), "0", key[:-1]]
        return self._sometimes(key, *edge_cases)

    def _station(self) -> str | None:
        return self._sometimes(
            str(self._random.randint(1, 6)), None, "", " 2 ", "99", "Stop 3"
        )

    def _time(self, date_format: str, separator: str) -> str:
        day = _START + timedelta(
            days=self._random.choice([0, 1, 2, 23, 24, 50, 54, 83, 85])
        )
        timestamp = day + timedelta(
            hours=self._random.choice([1, 2, 7, 7, 7, 8, 17, 23])
        )
        timestamp += timedelta(
            seconds=self._random.choice([0, 0, 30, 59, 60, 61, 1800, 3599])
        )
        date_prefix = f"{timestamp:{date_format}}{separator}"
        return date_prefix + self._sometimes(f"{timestamp:%H:%M:%S}", *EDGE_CASE_TIMES)

    def _timestamp(self, separator: str, suffix: str = "") -> str | None:
        text = self._time("%Y-%m-%d", separator) + suffix
        edge_cases = [
            None,
            "?",
            f" {text} ",
            text + "\n",
            text + "+00:00",
            text.replace("-0", "-"),
        ]
        return self._sometimes(
            text, *edge_cases, "2027" + text[4:], "2025-02-30" + text[10:]
        )

    def _number(self, *valid_values: str) -> str | None:
        return self._sometimes(
            self._random.choice(valid_values), *EDGE_CASE_NUMBERS, rate=0.15
        )

    def _validation(self) -> tuple:
        event_type = self._sometimes(
            "ENTRADA", "TRANSBORDO", " transbordo", None, 'a "b", c', rate=0.3
        )
        timestamp = self._timestamp(" ")
        fare = self._number("1.75", "0")
        return (
            self._event_id(),
            self._key("TM"),
            self._station(),
            "B1",
            timestamp,
            fare,
            event_type,
        )

    def _payment(self) -> tuple:
        day, time_of_day = self._time("%d/%m/%Y", " ").split()
        edge_cases = [
            None,
            f" {day}",
            "9/3/2025",
            "31/04/2025",
            "04/25/2025",
            day + "x",
        ]
        day = self._sometimes(day, *edge_cases)
        status = self._sometimes("1", "7", " 9", "07", None, rate=0.3)
        return (
            day,
            time_of_day,
            self._key("TU"),
            self._station(),
            "U1",
            self._number("110", "225"),
            status,
        )

    def _boarding(self) -> tuple:
        timestamp = self._timestamp("T", "Z")
        cabin = self._number("4")
        fare = self._number("4.25")
        return (
            self._event_id(),
            self._key("AM"),
            self._station(),
            "X",
            timestamp,
            cabin,
            fare,
        )

    def _trip(self) -> tuple:
        entry = {"station": self._station(), "ts": self._timestamp("T")}
        exit_ts = self._sometimes(entry["ts"], self._timestamp("T"), rate=0.3)
        gates = entry, {"station": self._station(), "ts": exit_ts}
        points = [self._sometimes(gate, None, rate=0.04) for gate in gates]
        measures = self._number("3.20"), self._number("0", "1", "2", "600")
        return self._event_id(), self._key("MR"), *points, *measures

    def _change(self) -> tuple:
        seq = self._sometimes(str(self._random.randint(1, 900)), *EDGE_CASE_NUMBERS)
        op = self._random.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        op = self._sometimes(op, None, "MERGE", " deleted", "Inserted")
        card = self._sometimes(
            self._key("TM"), "SIN-TARJETA", self._key("MR"), "TC-00009999"
        )
        attributes = (
            self._sometimes("regular", None, " ", "senior", rate=0.4),
            self._sometimes("Zona 1", *ZONE_LABELS, *EDGE_CASE_ZONES, rate=0.3),
            self._sometimes("VIGENTE", None, rate=0.2),
        )
        return seq, self._timestamp(self._random.choice("T ")), op, card, *attributes

    def _feed(self, source_name: str, make_row) -> list[dict]:
        values, rows = [], []
        for month in (3, 4, 6, 7):
            for line in range(2, 100):
                values.append(self._sometimes(make_row(), *values or [make_row()]))
                lineage = make_lineage(
                    line, f"{source_name}-{month}", datetime(2025, month, 28, 3)
                )
                rows.append(
                    dict(zip(SOURCES[source_name].columns, values[-1], strict=True))
                    | lineage
                )
        return rows

    def _zones(self) -> list[dict]:
        zones = [(n, f"zona {n}", "city") for n in (1, 6, 8, 12, 17)]
        zones += [
            (3, "zona 3", None),
            (202, "penaluma", "town"),
            (-1, "unmapped", "unknown"),
        ]
        return [
            {
                "zone_id": zone_id,
                "zone_key": key,
                "zone_name": key.title(),
                "zone_type": zone_type,
            }
            for zone_id, key, zone_type in zones
        ]

    def _holidays(self) -> list[dict]:
        holidays = [(date(2025, 3, 10), name) for name in ("Fair", None, "Eve", "Eve")]
        holidays += [(date(2025, 4, 1), None), (None, "Undated")]
        return [{"holiday_date": day, "holiday_name": name} for day, name in holidays]

    def _catalog(self) -> list[dict]:
        return [
            {
                "operator_code": code,
                "station_id": self._station(),
                "station_name": f"Stop {line}",
                "line_name": self._sometimes("L1", None, ' "L2", andén\n'),
                "zone_text": self._sometimes(
                    self._random.choice(ZONE_LABELS), *EDGE_CASE_ZONES, rate=0.2
                ),
                **{
                    name: self._number("1.5", "14.25", "3")
                    for name in ("lat", "lon", "km")
                },
                **make_lineage(
                    line, f"{code}-{snapshot}", datetime(2025, min(snapshot, 2), 1)
                ),
            }
            for code in ("TM", "TU", "AM", "MR", "XX")
            for snapshot in (1, 2, 3)
            for line in range(2, 8)
        ]

    def _csv_line(self, values: tuple) -> bytes:
        fields = [(value or "").replace("\n", "") for value in values]
        quote_all = self._random.random() < 0.2
        line = ",".join(
            '"' + field.replace('"', '""') + '"' if quote_all or "," in field else field
            for field in fields
        )
        edge_cases = [text.encode() for text in EDGE_CASE_CSV] + [
            line.encode() + b"\xf1",
            b"\xe2\x82",
        ]
        return self._sometimes(line.encode(), *edge_cases, rate=0.2)

    def _json_line(self, values: tuple) -> bytes:
        field_names = ["trip_id", "card", "entry", "exit", "fare_gtq", "duration_s"]
        line = (
            json.dumps(dict(zip(field_names, values, strict=True)))
            .replace('"3.20"', "3.20")
            .encode()
        )
        return self._sometimes(line, line[:40], line.replace(b"MR", b"M\xd1R"))

    def _files(self, row_factories: dict) -> list[dict]:
        contents = [
            ("rail_trips", "\n".join(EDGE_CASE_JSON).encode()),
            ("unknown_source", b"a;b\n1;2;3"),
        ]
        for name, source in SOURCES.items():
            header = ",".join(source.declared_header).encode()
            make_row = row_factories.get(
                name, lambda: tuple(self._station() for _ in source.columns)
            )
            encode = self._csv_line if source.is_csv else self._json_line
            dialects = [
                (b"", header, b"\n", b"\n"),
                (b"\xef\xbb\xbf", header.upper(), b"\r\n", b""),
            ]
            for bom, header_line, newline, trailing_newline in (
                dialects if name != "cable_stations" else []
            ):
                lines = [encode(make_row()) for _ in range(30)]
                lines = (
                    [header_line.replace(b",", b", "), *lines]
                    if source.is_csv
                    else lines
                )
                contents.append((name, bom + newline.join(lines) + trailing_newline))
            if name in row_factories:
                tsv_content = header.replace(b",", b"\t") + b'\n"a\tb"'
                edge_cases = [b"", b"\xef\xbb\xbf", b"\n", header, tsv_content]
                contents += [
                    (name, content) for content in (contents[-1][1], *edge_cases, b"")
                ]
        self._random.shuffle(contents)
        return [
            {
                "file_id": file_id,
                "source_name": name,
                "file_name": f"{name}.txt",
                "received_at": datetime(2025, 7, self._random.randint(10, 12)),
                "file_content": content,
            }
            for file_id, (name, content) in enumerate(contents)
        ]

    def _messages(self, row_factories: dict) -> list[dict]:
        messages = []
        for topic in ("brt_validations", "cable_boardings", "bus_transactions"):
            sent_messages = []
            for position in range(360):
                file_hash = self._random.choice(
                    [f"{topic}-7", "new-a", "new-b", "new-c"]
                )
                lineage = [
                    ("file_hash", file_hash.encode()),
                    ("line", b"%d" % (position // 2)),
                ]
                edge_cases = [
                    None,
                    [],
                    lineage[:1],
                    lineage[1:],
                    [("line", b"1"), *lineage],
                ]
                edge_cases += [
                    [*lineage, ("line", b"x")],
                    [*lineage, ("file_hash", None)],
                ]
                value = self._sometimes(
                    self._csv_line(row_factories[topic]()), None, rate=0.02
                )
                message = value, self._sometimes(lineage, *edge_cases)
                value, headers = self._sometimes(
                    message, *sent_messages or [message], rate=0.2
                )
                sent_messages.append((value, headers))
                messages.append(
                    {
                        "topic": topic,
                        "topic_partition": position % 3,
                        "msg_offset": position // 3,
                        "msg_value": value,
                        "headers": headers
                        and [{"key": k, "value": v} for k, v in headers],
                    }
                )
        self._random.shuffle(messages)
        return messages

    def _with_earlier_loads(self, tables: dict) -> dict:
        """Add prior loads of the bus and BRT feeds' large files: one committed and one partial per feed."""
        ingest_log, malformed_rows = [], []
        for name in ("bus_transactions", "brt_validations"):
            files = tables["source_files"]
            contents = [
                file["file_content"] for file in files if file["source_name"] == name
            ]
            hashes = sorted(
                {hashlib.sha256(c).hexdigest() for c in contents if len(c) > 500}
            )
            for file_hash, status in zip(hashes, ["OK", "PARCIAL"], strict=True):
                attempt = {
                    "source_name": name,
                    "file_hash": file_hash,
                    "status": status,
                }
                ingest_log += 2 * [
                    attempt | {"run_id": "r1", "route": "batch", "started_at": _START}
                ]
                tables[name] += [
                    tables[name][n] | make_lineage(n, file_hash) for n in (2, 3)
                ]
                bad_row = {"source_name": name, "raw_line": "", "reason": "empty_line"}
                malformed_rows += [
                    bad_row | make_lineage(4, file_hash),
                    bad_row | make_lineage(len(ingest_log), "new-a"),
                ]
        return tables | {"ingest_log": ingest_log, "malformed_lines": malformed_rows}
