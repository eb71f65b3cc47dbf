"""Profile the date formats, time zones and day partitions of the raw feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    trim,
)

from farehouse.functions import parsing
from farehouse.functions.columns import alias_columns, percent, safe_divide, total
from farehouse.functions.times import utc_to_local, year_month
from farehouse.operators.frames import union_all
from farehouse.settings import LOCAL_ZONE
from farehouse.sources.specs import BRT, BUS, CABLE, EVENT_FEEDS, RAIL
from farehouse.sources.tables import Tables


def get_service_period(accepted_validations: DataFrame) -> Column:
    """Return the date range of the BRT feed, whose timestamps are trusted, as a scalar struct."""
    date_bounds = alias_columns(
        first_day="min(date(ts_local))", last_day="max(date(ts_local))"
    )
    return accepted_validations.agg(struct(*date_bounds)).scalar()


def probe_date_formats(
    payments: DataFrame, accepted_validations: DataFrame
) -> DataFrame:
    """Count bus payments per month under day-first and month-first date parsing.

    The correct format yields few parse failures and few dates outside the service period.
    """
    raw_date_counts = payments.groupBy("fecha").count()
    parsed_dates = alias_columns(
        day_first=parsing.parse_slash_date("fecha", day_first=True),
        month_first=parsing.parse_slash_date("fecha", day_first=False),
    )
    monthly_groups = (
        raw_date_counts.unpivot("count", parsed_dates, "reading", "day")
        .withColumn("period", get_service_period(accepted_validations))
        .groupBy(
            "reading",
            coalesce(year_month("day"), lit("unreadable")).alias("year_month"),
        )
    )
    total_rows = F.sum(F.sum("count")).over(Window.partitionBy("reading"))
    is_outside_period = "day NOT BETWEEN period.first_day AND period.last_day"
    return monthly_groups.agg(
        *alias_columns(
            row_count="sum(count)",
            share_pct=percent("sum(count)", total_rows),
            first_day="min(day)",
            last_day="max(day)",
            outside_period=total(f"IF({is_outside_period}, count, 0)"),
        )
    )


def probe_clock_alignment(tables: Tables, local_zone: str = LOCAL_ZONE) -> DataFrame:
    """Count raw rows by operator and hour of day, with cable-car rows in both UTC and local time."""
    utc_ts = parsing.parse_timestamp("text", "T", suffix="Z")
    series_by_feed = {
        BRT: {"TM": parsing.parse_timestamp("text", " ")},
        BUS: {"TU": parsing.parse_time("text")},
        RAIL: {"MR": parsing.parse_timestamp("text", "T")},
        CABLE: {"AM_UTC": utc_ts, "AM": utc_to_local(utc_ts, local_zone)},
    }
    event_times = union_all(
        tables[feed.name]
        .select(trim(feed.time_column).alias("text"))
        .unpivot("text", alias_columns(**series), "series", "moment")
        for feed, series in series_by_feed.items()
    )
    total_parsed = F.sum(count("moment")).over(Window.partitionBy("series"))
    return event_times.groupBy(
        "series", *alias_columns(clock_hour="coalesce(hour(moment), -1)")
    ).agg(
        *alias_columns(
            row_count="count(*)",
            hour_share=safe_divide("nullif(count(moment), 0)", total_parsed),
            z_suffix="count_if(endswith(text, 'Z'))",
            offset_suffix=count_if(col("text").rlike(r"[+-][0-9]{2}:?[0-9]{2}\z")),
        )
    )


def audit_partitions(tables: Tables, accepted_validations: DataFrame) -> DataFrame:
    """Report the row count, load-date fallbacks and time range per event feed and day partition."""
    events = union_all(
        tables[feed.name].select(
            *alias_columns(
                source_name=lit(feed.name),
                text=feed.time_column,
                **feed.day_partition(),
            )
        )
        for feed in EVENT_FEEDS
    )
    partition_stats = events.groupBy("source_name", "partition_day").agg(
        *alias_columns(
            row_count="count(*)",
            default_rows="count_if(default_partition)",
            first_text="min(text)",
            last_text="max(text)",
        )
    )
    is_outside_period = (
        "partition_day NOT BETWEEN string(period.first_day) AND string(period.last_day)"
    )
    return (
        partition_stats.withColumn("period", get_service_period(accepted_validations))
        .withColumn("outside_period", expr(f"({is_outside_period}) IS TRUE"))
        .drop("period")
    )
