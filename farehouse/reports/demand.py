"""Network demand reports by operator, month, hour and day type."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, hll_sketch_agg, inline, struct

from farehouse.functions.columns import (
    alias_columns,
    percent,
    safe_divide,
    total,
    sum_money,
    global_window,
)
from farehouse.functions.times import (
    month_start,
    weekday_name,
    weekday_number,
    year_month,
)
from farehouse.gold.aggregates import count_per_operator, operator_column_names
from farehouse.gold.dimensions import with_calendar_attributes
from farehouse.operators.frames import union_all
from farehouse.silver.events import is_transfer
from farehouse.silver.stations import UNMAPPED_ZONE
from farehouse.sources.specs import OPERATORS

# 2^14 registers give the HyperLogLog sketches a standard error below one percent.
_SKETCH_BITS = 14


def operator_volume(events: DataFrame) -> DataFrame:
    """Summarize each operator's ridership, internal transfers, revenue, date range and share."""
    aggregations = {
        "boardings": "count(*)",
        "trips": "count_if(NOT is_transfer)",
        "own_transfers": "count_if(is_transfer)",
        "amount": sum_money(),
        "persons": "count(DISTINCT person_id)",
        "first_day": "min(event_date)",
        "last_day": "max(event_date)",
        "unmapped": f"count_if(zone_id = {UNMAPPED_ZONE})",
    }
    ratios = {
        "mean_fare": safe_divide("amount", "boardings"),
        "own_transfer_pct": percent("own_transfers", "boardings"),
        "unmapped_pct": percent("unmapped", "boardings"),
        "share_pct": percent("boardings", F.sum("boardings").over(global_window())),
    }
    return (
        events.groupBy("operator_code")
        .agg(*alias_columns(**aggregations))
        .withColumns(ratios)
    )


def compute_line_demand(accepted: Mapping[str, DataFrame]) -> DataFrame:
    """Compute daily boardings, trips and revenue per line from Silver's accepted tables.

    Line names are used as reported by each boarding, without normalizing their spelling. The bus
    reports its route, and the light rail reports no line.
    """
    df = union_all(
        feed.withColumnRenamed("route", "line_name") for feed in accepted.values()
    )
    return df.groupBy(
        *alias_columns(event_date="date(ts_local)"), "operator_code", "line_name"
    ).agg(
        *alias_columns(
            boardings="count(*)", trips=count_if(~is_transfer()), amount=sum_money()
        )
    )


def monthly_trips(events: DataFrame, demand: DataFrame) -> DataFrame:
    """Count official trips per month from both the events and the demand aggregate."""
    month = month_start("event_date").alias("month_start")
    event_counts = events.groupBy(month).agg(
        *alias_columns(
            boardings="count(*)",
            trips="count_if(NOT is_transfer)",
            days_with_data="int(count(DISTINCT event_date))",
        )
    )
    demand_totals = demand.groupBy(month).agg(
        total("IF(NOT is_transfer, boardings, 0)").alias("trips_from_aggregate")
    )
    return event_counts.join(demand_totals, "month_start", "left").select(
        "month_start",
        "boardings",
        "trips",
        "trips_from_aggregate",
        "days_with_data",
        *alias_columns(
            boardings_per_day=safe_divide("boardings", "days_with_data"),
            is_complete="days_with_data = day(last_day(month_start))",
        ),
    )


def hourly_mode_profile(events: DataFrame) -> DataFrame:
    """Return each operator's boardings by hour of day, as a count and a percentage of its total."""
    hourly_counts = events.groupBy("event_hour").agg(*count_per_operator("boardings"))
    shares = {
        share_col: percent(
            f"nullif({count_col}, 0)", F.sum(count_col).over(global_window())
        )
        for count_col, share_col in zip(
            operator_column_names("boardings"),
            operator_column_names("pct"),
            strict=True,
        )
    }
    return hourly_counts.withColumns(shares)


def hourly_profile_correlation(events: DataFrame) -> DataFrame:
    """Correlate each operator pair's hourly profiles over the hours when both have boardings."""
    share_columns = dict(zip(OPERATORS, operator_column_names("pct"), strict=True))
    pairs = []
    for operator_a, operator_b in combinations(OPERATORS, 2):
        a = share_columns[operator_a]
        b = share_columns[operator_b]
        overlap = f"FILTER (WHERE {a} + {b} IS NOT NULL)"
        has_variance = f"min({a}) {overlap} < max({a}) {overlap} AND min({b}) {overlap} < max({b}) {overlap}"
        # Spark's corr raises an error on a constant series in ANSI mode.
        pearson = f"try_divide(regr_sxy({a}, {b}), sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))"
        metrics = alias_columns(
            operator_pair=f"'{operator_a}-{operator_b}'",
            shared_hours=f"int(count({a} + {b}))",
            correlation=f"IF({has_variance}, {pearson}, NULL)",
            max_gap_points=f"max(abs({a} - {b}))",
        )
        pairs.append(struct(*metrics))
    return (
        hourly_mode_profile(events)
        .agg(array(*pairs).alias("pairs"))
        .select(inline("pairs"))
    )


def day_type_demand(events: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute daily demand per operator on business and other days, and for ``ALL`` by weekday."""
    daily_counts = events.groupBy(
        col("event_date").alias("calendar_date"), "operator_code"
    ).count()
    groupings = (
        "operator_code, IF(is_business_day, 'business', 'other'), 'ALL', weekday_name"
    )
    return (
        with_calendar_attributes(daily_counts, holidays)
        .selectExpr(
            "calendar_date",
            "count",
            f"stack(2, {groupings}) AS (operator_code, day_type)",
        )
        .groupBy("operator_code", "day_type")
        .agg(
            *alias_columns(
                day_count="count(DISTINCT calendar_date)", boardings="sum(count)"
            )
        )
        .withColumn("boardings_per_day", safe_divide("boardings", "day_count"))
    )


def weekday_hour_heatmap(events: DataFrame) -> DataFrame:
    """Aggregate boardings, trips and mean fare by operator, weekday and hour."""
    grouped = events.groupBy(
        "operator_code", weekday_number("event_date").alias("weekday_no"), "event_hour"
    )
    return grouped.agg(
        *alias_columns(
            weekday_name=weekday_name(F.min("event_date")),
            boardings="count(*)",
            trips="count_if(NOT is_transfer)",
            mean_fare=safe_divide("sum(amount)", "count(*)"),
        )
    )


def estimate_distinct_riders(events: DataFrame) -> DataFrame:
    """Estimate distinct persons over the cube of month, operator and zone.

    Distinct counts are not additive across groups, but HyperLogLog sketches can be merged. The
    sketches are built once at the finest grain and then rolled up.
    """
    grouped = events.groupBy(
        month_start("event_date").alias("month"), "operator_code", "zone_id"
    )
    sketch = hll_sketch_agg("person_id", _SKETCH_BITS)
    sketches = grouped.agg(*alias_columns(rides="count(*)", riders=sketch))
    labels = {
        "year_month": year_month("month"),
        "zone_label": col("zone_id").cast("string"),
    }
    return (
        sketches.withColumns(labels)
        .cube("year_month", "operator_code", "zone_label")
        .agg(
            *alias_columns(
                boardings="sum(rides)",
                persons_estimate="hll_sketch_estimate(hll_union_agg(riders))",
            )
        )
        .fillna("ALL")
    )
