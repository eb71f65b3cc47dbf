"""Cast raw feeds to their target types and validate their rows.

The ``stage_*`` functions keep every row and list the rules it violates. ``accepted_rows`` is a
cheaper way to get only the valid rows, for jobs that need neither rejection reasons nor warnings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, when

from farehouse.functions.columns import Expression, alias_columns
from farehouse.functions.times import seconds_between
from farehouse.operators import rules
from farehouse.operators.duplicates import (
    deduplicate_by_key,
    flag_duplicates,
    prefilter_duplicates,
)
from farehouse.operators.frames import union_all, with_computed_columns
from farehouse.operators.ordered import (
    BoundarySample,
    OrderedGroups,
    last_non_null,
    lag,
)
from farehouse.operators.tasks import with_small_partitions
from farehouse.settings import Settings
from farehouse.silver.feeds import BRT, BUS, CABLE, RAIL, REGISTRY, Feed, get_feeds
from farehouse.silver.stations import with_station
from farehouse.sources.specs import ORIGIN_KEY, SOURCE_ORDER

_LINEAGE_COLUMNS = (*ORIGIN_KEY, "_ingested_at")
_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _texts(raw: DataFrame, feed: Feed, *passthrough: Expression) -> DataFrame:
    trim_exprs = {name: f"trim({column})" for name, column in feed.texts.items()}
    return raw.select(*alias_columns(**trim_exprs), *passthrough)


def _cast_columns(trimmed: DataFrame, feed: Feed, settings: Settings) -> DataFrame:
    typed = with_computed_columns(trimmed, **feed.typed(settings))
    return typed.withColumn("operator_code", lit(feed.source.operator_code))


def parse_rows(
    raw: DataFrame, feed: Feed, settings: Settings, *passthrough: Expression
) -> DataFrame:
    """Trim and cast fields, keeping ``passthrough`` columns. Stateless, so it works on streams."""
    return _cast_columns(_texts(raw, feed, *passthrough), feed, settings)


def accepted_rows(
    raw: DataFrame, feed: Feed, settings: Settings, **more: str
) -> DataFrame:
    """Return the typed rows that pass all reject rules, with the extra columns in ``more``."""
    feed = get_feeds(settings)[feed.source.name]
    trimmed = _texts(raw, feed, *_LINEAGE_COLUMNS, *alias_columns(**more))
    # Deduplicate before validating, so a later duplicate never replaces a rejected first record.
    if feed.identity:
        candidates, unique_rows = prefilter_duplicates(trimmed, feed.identity)
        trimmed = deduplicate_by_key(
            candidates, feed.identity, SOURCE_ORDER
        ).unionByName(unique_rows)
    return (
        _cast_columns(trimmed, feed, settings)
        .where(rules.passes_all_rules([*feed.row_rules, *feed.optional_rules]))
        .select("operator_code", *feed.columns, *_LINEAGE_COLUMNS, *more)
    )


def accepted_with_flags(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return the accepted rows of a staged feed, with one boolean column per warning rule."""
    flags = {
        rule.name: rules.contains_rule("warn_rules", rule) for rule in feed.warnings
    }
    operator_code = lit(feed.source.operator_code).alias("operator_code")
    columns = [*feed.columns, *feed.details, *_LINEAGE_COLUMNS]
    return rules.filter_accepted(staged).select(
        operator_code, *columns, *alias_columns(**flags)
    )


def validate_rows(
    raw: DataFrame, feed: Feed, settings: Settings, sample: BoundarySample | None = None
) -> DataFrame:
    """Return typed rows with ``reject_rules`` and, if rejected, the raw row as ``original_row``."""
    trimmed = _texts(
        raw,
        feed,
        *_LINEAGE_COLUMNS,
        *alias_columns(**feed.details, _raw=struct(*raw.columns)),
    )
    if feed.identity:
        trimmed = flag_duplicates(
            trimmed, feed.identity, SOURCE_ORDER, "is_repeat", sample
        )
    reject_rules = get_feeds(settings)[feed.source.name].reject_rules
    original_row = when(col("reject_rules") != "", to_json("_raw", _LOSSLESS_JSON))
    return (
        with_computed_columns(
            _cast_columns(trimmed, feed, settings),
            reject_rules=rules.list_violated_rules(reject_rules),
        )
        .withColumn("original_row", original_row)
        .drop("_raw")
    )


def _select_staged_columns(validated: DataFrame, feed: Feed) -> DataFrame:
    warn_rules = rules.list_violated_rules(feed.warnings).alias("warn_rules")
    quality_columns = ["reject_rules", warn_rules, "original_row"]
    return validated.select(
        *ORIGIN_KEY, *feed.columns, *quality_columns, "_ingested_at", *feed.details
    )


def _with_station_listed(validated: DataFrame, stations: DataFrame) -> DataFrame:
    return with_station(validated, stations, "station_id", station_listed="true")


def stage_brt_validations(
    raw: DataFrame, stations: DataFrame, accepted_changes: DataFrame, settings: Settings
) -> DataFrame:
    """Stage turnstile reads, with warnings for double reads and unregistered cards.

    Each registered card adds a marker row that sorts before its reads, so both warnings are
    computed in a single shuffle.
    """
    row_count = raw.count()
    raw = with_small_partitions(raw, row_count)
    is_read = lit(True).alias("_is_read")
    sample = BoundarySample.of(raw, row_count).stored(
        lambda df: parse_rows(df, BRT, settings, *ORIGIN_KEY, is_read)
    )
    card_markers = accepted_changes.where("card IS NOT NULL").selectExpr(
        "card AS rider_key", "false AS _is_read", "true AS _is_registered"
    )
    order_columns = ["_is_read", "station_id", "ts_local", *SOURCE_ORDER]
    validated = validate_rows(raw, BRT, settings, sample).select("*", is_read)
    reads = (
        OrderedGroups(sample, ["rider_key"], order_columns)
        .annotate(
            union_all([validated, card_markers.distinct()]),
            _before=lag("station_id", "ts_local", "event_id"),
            card_registered=last_non_null("_is_registered"),
        )
        .where("_is_read")
    )
    is_double_read = col("_before.station_id").eqNullSafe(col("station_id")) & (
        seconds_between("_before.ts_local", "ts_local") <= settings.double_read_seconds
    )
    reads = reads.withColumn(
        "recent_event_id", when(is_double_read, col("_before.event_id"))
    )
    # Leaving file hashes unsorted would double the cost of every downstream write and shuffle.
    return _select_staged_columns(
        _with_station_listed(reads, stations), BRT
    ).sortWithinPartitions(*ORIGIN_KEY)


def stage_bus_transactions(
    raw: DataFrame, stations: DataFrame, settings: Settings
) -> DataFrame:
    """Stage bus payments. They have no ID, so duplicates are detected by comparing all fields."""
    return _select_staged_columns(
        _with_station_listed(validate_rows(raw, BUS, settings), stations), BUS
    )


def stage_cable_boardings(
    raw: DataFrame, stations: DataFrame, settings: Settings
) -> DataFrame:
    """Stage cable car boardings, whose source timestamps are in UTC."""
    return _select_staged_columns(
        _with_station_listed(validate_rows(raw, CABLE, settings), stations), CABLE
    )


def stage_rail_trips(
    raw: DataFrame, stations: DataFrame, settings: Settings
) -> DataFrame:
    """Stage rail trips, checking both the entry and exit stations."""
    trips = _with_station_listed(validate_rows(raw, RAIL, settings), stations)
    return _select_staged_columns(
        with_station(trips, stations, "exit_station_id", exit_listed="true"), RAIL
    )


def stage_registry_log(raw: DataFrame, settings: Settings) -> DataFrame:
    """Stage registry changes. Each row is validated independently, so no shuffle is needed."""
    return _select_staged_columns(validate_rows(raw, REGISTRY, settings), REGISTRY)
