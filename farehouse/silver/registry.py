"""Apply the card registry's CDC log to build its SCD Type 2 history and current state.

Changes are ordered by sequence number, with source order as the tiebreaker. Commit timestamps are
recorded but not used to order changes, because they are too often tied or out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lead,
    sequence,
    struct,
    when,
)

from farehouse.functions.columns import alias_columns, total, sum_money
from farehouse.functions.keys import surrogate_key
from farehouse.functions.times import month_start
from farehouse.operators.frames import union_all
from farehouse.operators.history import get_latest_state, join_as_of, build_scd2_history
from farehouse.operators.ordered import OrderedGroups, lag, running_min
from farehouse.silver.stations import conform_zone
from farehouse.sources.specs import SOURCE_ORDER

ATTRIBUTES = ("profile", "home_zone", "card_state")
CHANGE_ORDER = ("seq", *SOURCE_ORDER)

STATE_COLUMNS = ("profile", "home_zone", "home_zone_id", "card_state", "active")
_VALIDITY_COLUMNS = ("valid_from_seq", "valid_from_ts", "valid_to_seq", "valid_to_ts")
_FLAG_COLUMNS = ("is_current", "no_prior_insert", "reactivated")


def build_card_versions(accepted_changes: DataFrame) -> DataFrame:
    """Build one row per card version. A delete is recorded as an inactive version (soft delete)."""
    changes = accepted_changes.withColumn("active", col("op") != "DELETE")
    versions = build_scd2_history(
        changes, "card", CHANGE_ORDER, ATTRIBUTES, ["seq", "commit_ts"]
    )
    return versions.select(
        "card",
        *ATTRIBUTES,
        "active",
        *alias_columns(
            version_no="int(version_no)",
            version_sk=surrogate_key("card", "seq"),
            opened_by="op",
            valid_from_seq="seq",
            valid_from_ts="commit_ts",
            valid_to_seq="successor.seq",
            valid_to_ts="successor.commit_ts",
            is_current="successor IS NULL",
            no_prior_insert="was_active IS NULL AND op != 'INSERT'",
            reactivated="active AND was_active IS FALSE",
        ),
    )


def history(accepted_changes: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the card version history with conformed home zones."""
    versions = conform_zone(
        build_card_versions(accepted_changes), zones, "home_zone", "home_zone_id"
    )
    return versions.select(
        "card",
        "version_no",
        "version_sk",
        *STATE_COLUMNS,
        "opened_by",
        *_VALIDITY_COLUMNS,
        *_FLAG_COLUMNS,
    )


def current(registry_history: DataFrame) -> DataFrame:
    """Return the current version of each card."""
    return registry_history.where("is_current").select(
        "card", "version_no", *STATE_COLUMNS, "valid_from_seq", "valid_from_ts"
    )


def stamp_changes(accepted_changes: DataFrame) -> DataFrame:
    """Prepare changes for ``merge_stamps`` by wrapping values in structs, ordering key first."""
    known_attributes = {
        f"known_{name}": when(
            expr(f"op != 'DELETE' AND {name} IS NOT NULL"), struct(*CHANGE_ORDER, name)
        )
        for name in ATTRIBUTES
    }
    last_change = struct(*CHANGE_ORDER, "op", *ATTRIBUTES)
    return accepted_changes.select(
        "card", *alias_columns(last_change=last_change, **known_attributes)
    )


def merge_stamps(stamped: DataFrame) -> DataFrame:
    """Merge ``stamp_changes`` output and prior results, in any order, into one row per card."""
    return get_latest_state(stamped, "card")


def extract_card_states(merged: DataFrame) -> DataFrame:
    """Extract each card's current state from the output of ``merge_stamps``."""
    is_active = "last_change.op != 'DELETE'"
    values = {
        name: f"IF({is_active}, last_change.{name}, known_{name}.{name})"
        for name in ATTRIBUTES
    }
    return merged.select(
        "card",
        *alias_columns(
            last_seq="last_change.seq",
            last_op="last_change.op",
            active=is_active,
            **values,
        ),
    )


def get_latest_card_states(accepted_changes: DataFrame) -> DataFrame:
    """Compute current card states in one aggregation, for jobs that do not need version numbers."""
    return extract_card_states(merge_stamps(stamp_changes(accepted_changes)))


def counts(staged_log: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one row reconciling applied and quarantined changes, and active and deleted cards."""
    is_applied = "reject_rules = ''"
    change_metrics = {
        "changes": "count(*)",
        "quarantined": f"count_if(NOT {is_applied})",
        "applied": f"count_if({is_applied})",
        "inserts": f"count_if({is_applied} AND op = 'INSERT')",
        "updates": f"count_if({is_applied} AND op = 'UPDATE')",
        "deletes": f"count_if({is_applied} AND op = 'DELETE')",
        "cards_before": f"bigint(any({is_applied}))",
    }
    has_repeated_insert = f"bigint({change_metrics['inserts']} > 1)"
    version_metrics = {
        "cards_active": "count_if(is_current AND active)",
        "cards_removed": "count_if(is_current AND NOT active)",
        "cards_without_insert": "bigint(any(no_prior_insert))",
        "cards_reactivated": "bigint(any(reactivated))",
    }
    card_counts = union_all(
        [
            staged_log.groupBy("card").agg(
                *alias_columns(
                    **change_metrics, cards_repeated_insert=has_repeated_insert
                )
            ),
            versions.groupBy("card").agg(
                *alias_columns(**version_metrics, versions="count(*)")
            ),
        ]
    )
    metric_names = [
        *change_metrics,
        *version_metrics,
        "cards_repeated_insert",
        "versions",
    ]
    return card_counts.agg(*[total(name).alias(name) for name in metric_names])


def build_daily_snapshot(registry_history: DataFrame) -> DataFrame:
    """Count active cards at the end of each day, by home zone and profile.

    To avoid a cross join of cards and days, each version contributes +1 to its group on its start
    date and -1 on its end date. Only the groups' running totals are exploded into daily rows.
    """
    dated_versions = registry_history.where("valid_from_ts IS NOT NULL").selectExpr(
        "card",
        "-version_no AS newest_first",
        "date(valid_from_ts) AS begins",
        "active",
        "home_zone_id",
        "profile",
    )
    # Commit timestamps can be out of order, so a version ends as soon as any higher version starts.
    by_card = OrderedGroups(dated_versions, ["card"], ["newest_first"])
    intervals = by_card.annotate(
        by_card.sliced(dated_versions), earliest=running_min("begins")
    )
    intervals = by_card.annotate(intervals, higher=lag("earliest"))
    active_delta = "int(active AND (higher IS NULL OR higher.earliest > begins))"
    deltas = intervals.selectExpr(
        "home_zone_id",
        "profile",
        f"stack(2, begins, {active_delta}, higher.earliest, -{active_delta}) AS (day, step)",
    ).where("day IS NOT NULL")

    day_window = Window.partitionBy("home_zone_id", "profile").orderBy("day")
    daily_deltas = deltas.groupBy("home_zone_id", "profile", "day").agg(
        F.sum("step").alias("step")
    )
    last_day = dated_versions.agg(F.max("begins")).scalar()
    running_totals = daily_deltas.withColumns(
        {
            "active_cards": F.sum("step").over(day_window),
            "until": coalesce(date_sub(lead("day").over(day_window), 1), last_day),
        }
    )
    return running_totals.where("active_cards > 0").select(
        explode(sequence("day", "until")).alias("snapshot_date"),
        "home_zone_id",
        "profile",
        "active_cards",
    )


def count_boardings_by_card_state(
    validations: DataFrame, versions: DataFrame
) -> DataFrame:
    """Count monthly BRT boardings by the card's registry state as of the boarding time.

    Both inputs are scanned more than once, so pass materialized tables.
    """
    joined = join_as_of(
        validations.selectExpr("rider_key AS card", "ts_local", "amount", "event_id"),
        versions.selectExpr(
            "card", "valid_from_ts", "struct(version_no, active, profile) AS version"
        ),
        key="card",
        event_time="ts_local",
        valid_from="valid_from_ts",
    )
    state = (
        "CASE WHEN NOT has_versions THEN 'unregistered' WHEN version IS NULL THEN 'not_yet' "
        "WHEN version.active THEN 'active' ELSE 'deleted' END"
    )
    group_columns = alias_columns(
        month_start=month_start("ts_local"),
        registry_state=state,
        profile="version.profile",
    )
    return joined.groupBy(*group_columns).agg(
        *alias_columns(
            boardings="count(*)", cards="count(DISTINCT card)", amount=sum_money()
        )
    )
