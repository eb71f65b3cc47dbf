"""Dimension tables of the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, sequence

from farehouse.functions.columns import (
    Expression,
    alias_columns,
    percent,
    to_column,
    total,
    global_window,
)
from farehouse.functions.keys import surrogate_key
from farehouse.functions.times import weekday_name, weekday_number
from farehouse.operators.frames import create_literal_table
from farehouse.settings import PEAK_FACTOR

# Operator code, mode, whether exits are recorded, and the unit of source amounts.
_OPERATORS = (
    ("TM", "rapid bus", False, "units"),
    ("TU", "city bus", False, "cents"),
    ("AM", "cable car", False, "units"),
    ("MR", "light rail", True, "units"),
)
# Time-of-day bands mapped to their last hour (inclusive).
_DAY_BANDS = {"madrugada": 4, "manana": 11, "mediodia": 13, "tarde": 18, "noche": 23}


def date_key(date_col: Expression) -> Column:
    """Return a date's surrogate key. Fact tables compute it to avoid a join with ``dim_date``."""
    return surrogate_key(to_column(date_col).cast("date").cast("string"))


def dim_operator(spark: SparkSession) -> DataFrame:
    """Build the dimension table of the four operators."""
    schema = "operator_code string, mode string, records_whole_trips boolean, amount_unit string"
    return create_literal_table(spark, _OPERATORS, schema)


def dim_rider(identity: DataFrame) -> DataFrame:
    """Build the rider dimension, keeping pseudonyms and dropping raw identifiers."""
    return identity.drop("raw_key", "card_number")


def with_calendar_attributes(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add calendar and holiday attributes for each ``calendar_date``, keeping existing columns."""
    holidays_by_date = holidays.groupBy(col("holiday_date").alias("calendar_date")).agg(
        *alias_columns(listings="count(*)", holiday_name="min(holiday_name)")
    )
    return dates.join(holidays_by_date, "calendar_date", "left").select(
        *dates.columns,
        *alias_columns(
            date_sk=date_key("calendar_date"),
            year_no="year(calendar_date)",
            month_no="month(calendar_date)",
            day_no="day(calendar_date)",
            weekday_no=weekday_number("calendar_date"),
            weekday_name=weekday_name("calendar_date"),
            is_holiday="listings IS NOT NULL",
            holiday_name="holiday_name",
            is_business_day="weekday(calendar_date) < 5 AND listings IS NULL",
        ),
    )


def dim_date(events: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build the date dimension from first to last boarding, with holiday and business day flags."""
    date_range = events.agg(
        sequence(F.min("event_date"), F.max("event_date")).alias("days")
    )
    return with_calendar_attributes(
        date_range.select(explode("days").alias("calendar_date")), holidays
    )


def is_peak(peak_factor: float, window: WindowSpec) -> Column:
    """Flag hours with ``boardings`` at least ``peak_factor`` times the mean of non-zero hours."""
    boardings = col("boardings")
    active_hours = count_if(boardings > 0).over(window)
    return (boardings > 0) & (
        boardings * active_hours >= F.sum(boardings).over(window) * peak_factor
    )


def dim_hour(
    events: DataFrame, peak_factor: float = PEAK_FACTOR, weight: str = "1"
) -> DataFrame:
    """Build the 24-row hour dimension, deriving peak hours from boarding volume.

    Each row of ``events`` represents ``weight`` boardings.
    """
    window = global_window()
    bands = [
        (
            hour,
            next(band for band, last_hour in _DAY_BANDS.items() if hour <= last_hour),
        )
        for hour in range(24)
    ]
    volume = events.groupBy(col("event_hour").alias("hour_sk")).agg(
        total(weight).alias("boardings")
    )
    hours = (
        create_literal_table(events.sparkSession, bands, "hour_sk int, day_band string")
        .join(volume, "hour_sk", "left")
        .fillna({"boardings": 0})
        .withColumn("is_peak", is_peak(peak_factor, window))
    )
    grand_total = F.sum("boardings").over(window)
    peak_total = F.sum(expr("IF(is_peak, boardings, 0)")).over(window)
    return hours.withColumns(
        {
            "share_pct": percent("boardings", grand_total),
            "peak_total_pct": percent(peak_total, grand_total),
        }
    )
