"""Strict parsing of numbers, dates and times from raw strings. Invalid values become null.

Spark's casts are lenient (accepting tabs, non-ASCII digits, missing seconds, time zone suffixes),
so values are validated with a regex and the cast is used only for conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    lit,
    substring_index,
    trim,
    when,
)

from farehouse.functions.columns import Expression, to_column

_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?[0-9]++)?"

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{1,2}-[0-9]{1,2}"
_SLASH_DATE_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/" + _YEAR_PATTERN
_TIME_PATTERN = r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def matches(text: Expression, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def _parse_decimal(text: Expression, decimal_type: str) -> Column:
    trimmed = trim(text)
    # Rounding 1e-999999999 exactly would take a billion digits, so near-zero values become 0 first.
    is_near_zero = F.abs(trimmed.try_cast("double")) < 1e-30
    return (
        when(matches(trimmed, _MANTISSA_PATTERN), trimmed)
        .when(
            matches(trimmed, NUMBER_PATTERN), when(is_near_zero, "0").otherwise(trimmed)
        )
        .try_cast(decimal_type)
    )


def readable_money(text: Expression) -> Column:
    """Parse a monetary amount, rounding half away from zero to cents."""
    return _parse_decimal(text, "decimal(10,2)")


def readable_int(text: Expression) -> Column:
    """Parse a 32-bit integer, rounding decimal and scientific notation half away from zero."""
    return _parse_decimal(text, "decimal(10,0)").try_cast("int")


def readable_long(text: Expression) -> Column:
    """Parse a 64-bit integer, rounding decimal and scientific notation half away from zero."""
    return _parse_decimal(text, "decimal(19,0)").try_cast("bigint")


def readable_double(text: Expression) -> Column:
    """Parse a finite floating-point number."""
    trimmed = trim(text)
    value = trimmed.try_cast("double")
    return when(matches(trimmed, NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def cents_to_money(cents: Expression) -> Column:
    """Convert integer cents to an exact decimal amount."""
    return (to_column(cents).cast("decimal(10,0)") * expr("0.01BD")).cast(
        "decimal(10,2)"
    )


def parse_timestamp(
    text: Expression, separators: str = " T", suffix: str = ""
) -> Column:
    """Parse ``YYYY-MM-DD`` followed by one of ``separators``, ``HH:MM:SS`` and ``suffix``.

    Zero-padding is optional.
    """
    trimmed = trim(text)
    pattern = f"{_ISO_DATE_PATTERN}[{separators}]{_TIME_PATTERN}{suffix}"
    return when(matches(trimmed, pattern), trimmed.try_cast("timestamp_ntz"))


def _slash_date_to_iso(text: Column, day_first: bool) -> Column:
    first = substring_index(text, "/", 1)
    middle = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring_index(text, "/", -1)
    month, day = (middle, first) if day_first else (first, middle)
    return when(matches(text, _SLASH_DATE_PATTERN), concat_ws("-", year, month, day))


def parse_slash_date(text: Expression, day_first: bool = True) -> Column:
    """Parse a ``DD/MM/YYYY`` date, or ``MM/DD/YYYY`` if ``day_first`` is false."""
    return _slash_date_to_iso(trim(text), day_first).try_cast("date")


def parse_date_and_time(date_text: Expression, time_text: Expression) -> Column:
    """Parse a timestamp from a ``DD/MM/YYYY`` column and an ``HH:MM:SS`` column."""
    return _combine_date_and_time(
        _slash_date_to_iso(trim(date_text), day_first=True), time_text
    )


def parse_time(text: Expression) -> Column:
    """Parse ``HH:MM:SS`` as a timestamp on 1970-01-01."""
    return _combine_date_and_time(lit("1970-01-01"), text)


def _combine_date_and_time(iso_date: Column, time_text: Expression) -> Column:
    trimmed = trim(time_text)
    return when(
        matches(trimmed, _TIME_PATTERN),
        concat(iso_date, lit(" "), trimmed).try_cast("timestamp_ntz"),
    )
