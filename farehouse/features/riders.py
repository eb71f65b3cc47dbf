"""Travel features, with one row per person and cutoff date.

A trip is a boarding that is known not to be a transfer. Active days, modes, recency and spend use
all boardings. These functions scan ``events`` more than once, so pass a materialized table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff, explode, expr, lit

from farehouse.functions.columns import (
    alias_columns,
    safe_divide,
    sum_money,
    global_window,
)
from farehouse.functions.keys import unpack_digests
from farehouse.gold.dimensions import is_peak
from farehouse.settings import PEAK_FACTOR
from farehouse.silver.stations import UNMAPPED_ZONE
from farehouse.sources.specs import OPERATORS

BOARDING_COLUMNS = (
    "person_id",
    "event_date",
    "event_hour",
    "operator_code",
    "amount",
    "is_transfer",
)
_GRAIN = ("person_id", "cutoff_date")
_TRIP_WINDOWS = {"trips_7d": 7, "trips_30d": 30, "trips_90d": 90}


def rider_features(
    events: DataFrame,
    cutoff: date | None = None,
    peak_factor: float = PEAK_FACTOR,
    by_hour: DataFrame | None = None,
) -> DataFrame:
    """Compute features as of ``cutoff`` (default: latest event date). Peak hours use all dates.

    If given, ``by_hour`` (from ``boardings_by_hour``) supplies the latest date and the peak hours.
    """
    volume = events.withColumn("boardings", lit(1)) if by_hour is None else by_hour
    hours = volume.groupBy("event_hour").agg(
        *alias_columns(boardings="sum(boardings)", last_day="max(event_date)")
    )
    cutoff_date = lit(cutoff) if cutoff else F.max("last_day").over(global_window())
    peak_cols = alias_columns(
        cutoff_date=cutoff_date, is_peak=is_peak(peak_factor, global_window())
    )
    return _compute_features(events, hours.select("event_hour", *peak_cols))


def features_by_person(
    by_person: DataFrame,
    cutoff: date | None = None,
    peak_factor: float = PEAK_FACTOR,
    by_hour: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rider_features`` from the output of ``boardings_by_person``."""
    return unpack_digests(
        rider_features(by_person, cutoff, peak_factor, by_hour), "person_id"
    )


def backfill(
    events: DataFrame, cutoffs: Sequence[date], peak_factor: float = PEAK_FACTOR
) -> DataFrame:
    """Compute point-in-time features for each cutoff. Peak hours also exclude later boardings."""
    hours = (
        events.groupBy("event_date", "event_hour")
        .count()
        .withColumn(
            "cutoff_date", explode(lit(sorted(set(cutoffs))).cast("array<date>"))
        )
        .where("event_date <= cutoff_date")
        .groupBy("cutoff_date", "event_hour")
        .agg(F.sum("count").alias("boardings"))
        .withColumn("is_peak", is_peak(peak_factor, Window.partitionBy("cutoff_date")))
    )
    features = _compute_features(events, hours.drop("boardings"))
    return features.select("cutoff_date", *features.drop("cutoff_date").columns)


def _compute_features(events: DataFrame, hours: DataFrame) -> DataFrame:
    """Compute features per person and cutoff, omitting ``top_zone_id`` if ``zone_id`` is absent.

    ``hours`` has at most 24 rows per cutoff, so it is safe to broadcast.
    """
    history = (
        events.join(broadcast(hours), "event_hour")
        .withColumns(
            {
                "days_back": datediff("cutoff_date", "event_date"),
                "is_trip": ~col("is_transfer"),
            }
        )
        .where("days_back >= 0")
    )
    activity_exprs = {
        **{name: name for name in (*_TRIP_WINDOWS, "trips_total", "active_days")},
        "n_modes": " + ".join(f"int(rides_{code} > 0)" for code in OPERATORS),
        "days_since_last": "days_since_last",
        "top_mode": _top_mode(),
    }
    spend_exprs = {
        "peak_share": safe_divide("peak_trips", "trips_total"),
        "total_spend": "total_spend",
        "spend_per_trip": safe_divide("total_spend", "trips_total"),
    }
    features = _aggregate_rider_totals(history).select(
        *_GRAIN, *alias_columns(**activity_exprs, **spend_exprs)
    )
    if "zone_id" not in events.columns:
        return features
    return features.join(_get_top_zones(history), list(_GRAIN), "left").select(
        *_GRAIN, *activity_exprs, "top_zone_id", *spend_exprs
    )


def _aggregate_rider_totals(history: DataFrame) -> DataFrame:
    """Aggregate totals per person and cutoff.

    Active days are encoded as a bitmap, so 64 days are shuffled as one row.
    """
    count_conditions = {
        **{
            name: f"is_trip AND days_back < {days}"
            for name, days in _TRIP_WINDOWS.items()
        },
        **{f"rides_{code}": f"operator_code = '{code}'" for code in OPERATORS},
        **{
            f"trips_{code}": f"is_trip AND operator_code = '{code}'"
            for code in OPERATORS
        },
        "trips_total": "is_trip",
        "peak_trips": "is_trip AND is_peak",
    }
    bucket_totals = history.groupBy(*_GRAIN, expr("days_back DIV 64")).agg(
        *alias_columns(
            **{
                name: f"count_if({condition})"
                for name, condition in count_conditions.items()
            }
        ),
        *alias_columns(
            days="bit_or(shiftleft(1L, days_back % 64))",
            latest="min(days_back)",
            amount="sum(amount)",
        ),
    )
    return bucket_totals.groupBy(*_GRAIN).agg(
        *[F.sum(name).alias(name) for name in count_conditions],
        *alias_columns(
            active_days="sum(bit_count(days))",
            days_since_last="min(latest)",
            total_spend=sum_money(),
        ),
    )


def _top_mode() -> Column:
    """Return the operator with the most trips (lowest code on ties), or null if there are none."""
    candidates = ", ".join(
        f"(-trips_{code} AS fewer, '{code}' AS code)" for code in OPERATORS
    )
    return expr(f"IF(trips_total > 0, least({candidates}).code, NULL)")


def _get_top_zones(history: DataFrame) -> DataFrame:
    return (
        history.where(f"is_trip AND zone_id != {UNMAPPED_ZONE}")
        .groupBy(*_GRAIN, "zone_id")
        .count()
        .groupBy(*_GRAIN)
        .agg(*alias_columns(top_zone_id="min_by(zone_id, struct(-count, zone_id))"))
    )
