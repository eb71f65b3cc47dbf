"""Transfers between operators, inferred from each person's consecutive boardings.

No operator records transfers to another. A boarding counts as a transfer if the person's previous
boarding was with another operator and within the transfer window, comparing timestamps truncated
to the minute.

These functions scan ``events`` more than once, so pass a materialized table. Its ``person_id`` and
``event_sk`` must be the hex digests from the Silver layer, because they are shuffled as binary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from farehouse.functions.columns import alias_columns, sum_money
from farehouse.functions.keys import unpack_digests
from farehouse.functions.times import clock_minutes_between
from farehouse.operators.frames import union_all
from farehouse.operators.ordered import OrderedGroups, last_non_null, lag
from farehouse.settings import TRANSFER_MINUTES
from farehouse.silver.timelines import (
    boardings_by_person,
    build_timelines,
    with_packed_keys,
)

TIMELINE_COLUMNS = ("person_id", "ts_local", "event_sk", "operator_code")


def _flag_operator_changes(
    events: DataFrame,
    timelines: OrderedGroups,
    transfer_minutes: int,
    recalled: Sequence[str] = (),
) -> DataFrame:
    with_previous = timelines.annotate(
        events, before=lag("operator_code", "ts_local", *recalled)
    )
    is_transfer = (col("before.operator_code") != col("operator_code")) & (
        clock_minutes_between("before.ts_local", "ts_local") <= transfer_minutes
    )
    return with_previous.withColumn("changes_operator", is_transfer.eqNullSafe(True))


def transfers(
    events: DataFrame,
    transfer_minutes: int = TRANSFER_MINUTES,
    recalled: Sequence[str] = (),
) -> DataFrame:
    """Return transfer boardings with the previous boarding's ``recalled`` columns in ``before``."""
    flagged = _flag_operator_changes(
        events, build_timelines(events), transfer_minutes, recalled
    )
    return flagged.where("changes_operator").drop("changes_operator")


def inferred_transfers(
    events: DataFrame, transfer_minutes: int = TRANSFER_MINUTES
) -> DataFrame:
    """Count transfers and distinct persons by operator pair and hour of the second leg."""
    return count_transfers(
        boardings_by_person(events.select(*TIMELINE_COLUMNS)), transfer_minutes
    )


def count_transfers(
    by_person: DataFrame, transfer_minutes: int = TRANSFER_MINUTES
) -> DataFrame:
    """Compute ``inferred_transfers`` from the output of ``boardings_by_person``."""
    return (
        by_person.where("from_operator != operator_code")
        .where(col("minutes_since") <= transfer_minutes)
        .groupBy(
            "from_operator", col("operator_code").alias("to_operator"), "event_hour"
        )
        .agg(*alias_columns(transfers="count(*)", persons="count(DISTINCT person_id)"))
    )


def build_linked_journeys(
    events: DataFrame, transfer_minutes: int = TRANSFER_MINUTES
) -> DataFrame:
    """Sessionize transfer-linked boardings into journeys of any length, keyed by first boarding."""
    boardings = with_packed_keys(events)
    splits = build_timelines(boardings).apart(boardings)
    journeys = union_all(
        _sessionize_boardings(df, timelines, transfer_minutes)
        for timelines, df in splits
    )
    return unpack_digests(journeys, "journey_sk", "person_id")


def _sessionize_boardings(
    events: DataFrame, timelines: OrderedGroups, transfer_minutes: int
) -> DataFrame:
    # Forward-fill the full first-leg struct so the carry-over between slices reuses the shuffle.
    legs = timelines.annotate(
        _flag_operator_changes(timelines.sliced(events), timelines, transfer_minutes),
        first_leg=last_non_null(
            "IF(changes_operator, NULL, struct(event_sk, zone_id, amount))"
        ),
    ).withColumn("journey_sk", col("first_leg.event_sk"))
    journeys = legs.groupBy("journey_sk", "person_id").agg(
        *alias_columns(
            any_operator="min(operator_code)",
            start_ts="min(ts_local)",
            last_ts="max(ts_local)",
            first_zone_id="max(IF(changes_operator, NULL, zone_id))",
            last_zone_id="max_by(zone_id, struct(ts_local, event_sk))",
            legs="count(*)",
            amount=sum_money(),
        )
    )
    return journeys.withColumn(
        "any_operator", expr("IF(legs = 1, any_operator, 'MULTI')")
    ).withColumnRenamed("any_operator", "operator_code")
