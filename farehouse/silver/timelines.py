"""Per-person boarding timelines, ordered by timestamp and then by event key.

These functions scan ``events`` more than once, so pass a materialized table. Its ``person_id`` and
``event_sk`` must be the hex digests generated in Silver, because they are shuffled as binary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from farehouse.functions.columns import alias_columns, total
from farehouse.functions.keys import pack_digests
from farehouse.functions.times import clock_minutes_between
from farehouse.operators.frames import union_all
from farehouse.operators.ordered import BoundarySample, OrderedGroups, lag
from farehouse.operators.sieve import might_contain
from farehouse.operators.tasks import with_small_partitions
from farehouse.storage.scratch import materialize, delete_materialized

_DETAIL_COLUMNS = ("is_transfer", "amount", "zone_id")


def with_packed_keys(events: DataFrame) -> DataFrame:
    """Convert ``person_id`` and ``event_sk`` to binary, preserving grouping and sort order."""
    return pack_digests(events, "person_id", "event_sk")


def build_timelines(events: DataFrame | BoundarySample) -> OrderedGroups:
    """Group boardings by person, in chronological order."""
    return OrderedGroups(events, ["person_id"], ["ts_local", "event_sk"])


def boardings_by_person(
    events: DataFrame, by_hour: DataFrame | None = None
) -> DataFrame:
    """Materialize all boardings clustered by person, so each task can aggregate a person locally.

    ``person_id`` is returned as binary. When the operator changes, ``from_operator`` and
    ``minutes_since`` refer to the previous boarding. Zone, amount and transfer flag are kept if
    present in ``events``. Pass the events' ``boardings_by_hour`` as ``by_hour`` to skip a count.

    The event key accounts for half of a row's shuffle cost, and is only needed as a tiebreaker when
    a person boards with two operators at the same timestamp. It is omitted from the first pass, and
    those persons are sorted again with it. If any persons are too skewed for a single task, one
    scan of the events materializes the rows of both the tied and the skewed persons.
    """
    detail_columns = [name for name in _DETAIL_COLUMNS if name in events.columns]
    projected = events.select(
        "person_id", "event_sk", "operator_code", *detail_columns, "ts_local"
    )
    row_count = (
        events.count()
        if by_hour is None
        else by_hour.agg(total("boardings")).first()[0]
    )
    boardings = with_packed_keys(with_small_partitions(projected, row_count))

    def materialize_timelines(groups: OrderedGroups, df: DataFrame) -> DataFrame:
        operator_changed = expr("before.operator_code IS DISTINCT FROM operator_code")
        derived_columns = alias_columns(
            event_date="date(ts_local)",
            event_hour="hour(ts_local)",
            from_operator=when(operator_changed, col("before.operator_code")),
            minutes_since=when(
                operator_changed, clock_minutes_between("before.ts_local", "ts_local")
            ),
            _is_tied=operator_changed & expr("before.ts_local = ts_local"),
        )
        lagged = groups.annotate(df, before=lag("operator_code", "ts_local"))
        return materialize(
            lagged.select(
                "person_id", "operator_code", *detail_columns, *derived_columns
            ),
            "zstd",
        )

    timelines = build_timelines(BoundarySample.of(boardings, row_count))
    (unsplit_groups, unskewed_rows), *skewed_parts = timelines.apart(boardings)
    first_pass = materialize_timelines(
        unsplit_groups, unskewed_rows.withColumn("event_sk", lit(None).cast("binary"))
    )
    person_hash = xxhash64("person_id")
    tied_hashes = materialize(
        first_pass.where("_is_tied").select(person_hash.alias("hash")).distinct()
    )
    has_ties = not tied_hashes.isEmpty()
    needs_tiebreak = might_contain(person_hash, tied_hashes) if has_ties else lit(False)
    if skewed_parts:
        skewed_or_tied = materialize(
            boardings.where(timelines.is_cut() | needs_tiebreak), "zstd"
        )
        (_, unskewed_rows), *skewed_parts = timelines.apart(skewed_or_tied)
    results = [first_pass]
    if has_ties:
        results = [
            first_pass.where(~needs_tiebreak),
            materialize_timelines(unsplit_groups, unskewed_rows.where(needs_tiebreak)),
        ]
    if skewed_parts:
        results += [materialize_timelines(*part) for part in skewed_parts]
        delete_materialized(skewed_or_tied)
    return union_all(results).drop("_is_tied")
