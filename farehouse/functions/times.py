"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    convert_timezone,
    date_format,
    datediff,
    dayofweek,
    hour,
    lit,
    minute,
    substring,
    trim,
    trunc,
    when,
)

from farehouse.functions.columns import Expression, to_column


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the lake."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_to_local(utc_ts: Expression, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_ts)


def seconds_between(start: Expression, end: Expression) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``."""
    return (to_column(end) - to_column(start)).cast("bigint")


def clock_minutes_between(start: Expression, end: Expression) -> Column:
    """Return the minutes between timestamps truncated to the minute: 10:00:59 to 11:01:00 is 61."""
    days = datediff(to_column(end).cast("date"), to_column(start).cast("date"))
    hours = days.cast("bigint") * 24 + hour(end) - hour(start)
    return hours * 60 + minute(end) - minute(start)


def month_start(date_col: Expression) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_column(date_col).cast("date"), "month")


def year_month(date_col: Expression) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring(to_column(date_col).cast("string"), 1, 7)


def weekday_number(date_col: Expression) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def weekday_name(date_col: Expression) -> Column:
    """Return the full English weekday name."""
    return date_format(date_col, "EEEE")


def iso_day_text(text: Expression) -> Column:
    """Extract a leading ``YYYY-MM-DD`` without validating the date; null if there is no match."""
    prefix = substring(trim(text), 1, 10)
    return when(prefix.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"), prefix)


def slashed_day_text(text: Expression) -> Column:
    """Reformat a leading ``DD/MM/YYYY`` as ``YYYY-MM-DD`` without validating the date.

    Return null if there is no match.
    """
    trimmed = trim(text)
    return when(
        trimmed.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}"),
        concat_ws(
            "-", trimmed.substr(7, 4), trimmed.substr(4, 2), trimmed.substr(1, 2)
        ),
    )
