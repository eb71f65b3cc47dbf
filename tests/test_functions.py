"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from farehouse.errors import SetupError
from farehouse.functions import keys, parsing, times
from farehouse.functions.csv import split_csv_line
from farehouse.functions.zones import zone_key
from farehouse.operators.frames import create_literal_table
from tests.support import by_hand
from tests.support.tables import SECRET, records


@pytest.fixture
def reads(odd):
    """Return a helper asserting that an expression on ``text`` maps each dict key to its value."""

    def assert_evaluates_to(expression, expected: dict):
        input_df = create_literal_table(
            odd.spark, [[text] for text in expected], "text string"
        )
        rows = records(
            input_df.repartition(1).select("text", expression.alias("value"))
        )
        assert {row["text"]: row["value"] for row in rows} == expected

    return assert_evaluates_to


def test_money_is_rounded_half_away_from_zero(reads):
    amounts = {
        "2.005": "2.01",
        "-2.005": "-2.01",
        " +3 ": "3",
        "1.5e2": "150",
        ".5": "0.5",
    }
    amounts |= {
        "0e50": "0",
        "1e-999999999": "0",
        "0" * 60 + "1": "1",
        "0.004" + "9" * 60: "0",
    }
    reads(
        parsing.readable_money("text"),
        {text: Decimal(n) for text, n in amounts.items()},
    )


@pytest.mark.parametrize(
    "reader",
    [
        parsing.readable_money,
        parsing.readable_int,
        parsing.readable_long,
        parsing.readable_double,
    ],
)
def test_invalid_numeric_strings_parse_to_null(reads, reader):
    inputs = [
        None,
        "",
        ".",
        "1,5",
        "\t1",
        "1\n",
        "７",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        "1e",
        "1e999",
    ]
    reads(reader("text"), dict.fromkeys([*inputs, "9" * 5000, "9" * 5000 + "x"]))


def test_overflow_after_rounding_returns_null(reads):
    reads(parsing.readable_money("text"), {"99999999.995": None})
    integers = {"112.5": 113, "-2147483648": -(2**31), "2147483647.5": None}
    reads(parsing.readable_int("text"), integers)
    reads(
        parsing.readable_long("text"),
        {str(2**63 - 1): 2**63 - 1, str(2**63): None, "1e3": 1000},
    )


def test_parse_timestamp_accepts_unpadded_and_rejects_invalid_values(reads):
    invalid = ["2025-02-30 10:00:00", "2025-03-04 24:00:00", "2025-03-04 10:00:60"]
    invalid += ["2025-03-04 10:00", "2025-03-04T10:00:00", "25-03-04 10:00:00"]
    invalid += ["2025-03-04 10:00:00.5", "2025-03-04 10:00:00Z", "0000-01-01 00:00:00"]
    valid = {" 2025-3-9 2:30:7 ": datetime(2025, 3, 9, 2, 30, 7)}
    reads(parsing.parse_timestamp("text", " "), valid | dict.fromkeys(invalid))


def test_parse_slash_date_supports_day_first_and_month_first(reads):
    reads(
        parsing.parse_slash_date("text"),
        {"3/04/2025": date(2025, 4, 3), "4/25/2025": None},
    )
    reads(
        parsing.parse_slash_date("text", day_first=False),
        {"4/25/2025": date(2025, 4, 25)},
    )


def test_utc_to_local_ignores_session_daylight_saving(reads):
    local_ts = times.utc_to_local(parsing.parse_timestamp("text", "T", "Z"), "-06:00")
    reads(
        local_ts,
        {
            "2025-03-09T08:30:00Z": datetime(2025, 3, 9, 2, 30),
            "2025-03-09T08:30:00": None,
        },
    )


def test_clock_minutes_between_truncates_seconds(reads):
    start = times.timestamp_literal(datetime(2025, 3, 8, 23, 30, 59))
    minutes = times.clock_minutes_between(start, parsing.parse_timestamp("text"))
    reads(
        minutes, {"2025-3-9 0:30:59": 60, "2025-3-9 0:31:0": 61, "2025-3-9 3:30:0": 240}
    )


def test_partition_day_is_extracted_without_date_validation(reads):
    reads(
        times.iso_day_text("text"),
        {" 2025-13-45T": "2025-13-45", "2025-3-4": None, None: None},
    )
    reads(
        times.slashed_day_text("text"), {"31/02/2025x": "2025-02-31", "1/02/2025": None}
    )


def test_zone_name_variants_normalize_to_same_key(reads):
    numbered = dict.fromkeys(
        ["Zona 7", "Z07", " zone - 7 ", "z-07", "ZONA\t7"], "zona 7"
    )
    named = dict.fromkeys(["PEÑALUMA", "Peñaluma"], "penaluma")
    edge_cases = {
        "Z10": "zona 10",
        "z00": "zona 0",
        "Z007": "z007",
        "z--7": "z--7",
        "Søl": "søl",
    }
    reads(zone_key("text"), numbered | named | edge_cases | {None: None})


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(lines=st.lists(st.text('a ,|\t"\r\\é', max_size=12), min_size=60, max_size=120))
def test_split_csv_line_matches_reference_parser(spark, delimiter, lines):
    lines = [*lines, '"' * 20_001, 'a""' * 10_000]
    lines_df = create_literal_table(spark, [[line] for line in lines], "line string")
    for row in records(
        lines_df.withColumn("fields", split_csv_line("line", delimiter))
    ):
        assert row["fields"] == by_hand.split_fields(row["line"], delimiter)


def test_card_numbers_parse_consistently_across_operators(reads):
    reads(
        keys.parse_card_number("text"),
        dict.fromkeys(["TC-00001234", "0000001234", "MR0001234"], 1234),
    )


def test_pseudonymize_returns_keyed_hash(reads, odd):
    pseudonym = keys.pseudonymize(
        keys.secret_column(odd.spark, SECRET), lit("TM"), "text"
    )
    reads(
        pseudonym,
        {"TC-1": hashlib.sha256(f"{SECRET}:TM:TC-1".encode()).hexdigest()[:20]},
    )


@pytest.mark.parametrize("missing", [None, "", "  "])
def test_missing_secret_raises_setup_error(spark, missing):
    with pytest.raises(SetupError, match="FAREHOUSE_SECRET"):
        keys.secret_column(spark, missing)
