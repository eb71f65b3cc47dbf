"""Change data capture (CDC) operators: SCD Type 2 history, latest state and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from farehouse.functions.columns import alias_columns
from farehouse.operators.frames import union_all
from farehouse.operators.ordered import (
    OrderedGroups,
    lead,
    last_non_null,
    lag,
    row_number,
    running_max,
)


def build_scd2_history(
    changes: DataFrame,
    key: str,
    order_by: Sequence[str],
    attributes: Sequence[str],
    validity_cols: Sequence[str],
) -> DataFrame:
    """Build a Type 2 slowly changing dimension with one row per change, skipping no-op changes.

    ``changes`` has a boolean ``active`` that is false for deletes. A delete ignores its own payload
    and forward-fills each attribute's last non-null value. Each version keeps its change's columns
    and gains ``version_no``, ``was_active`` (null in the first version) and ``successor``, a struct
    of the next version's ``validity_cols`` (null in the current version).
    """
    groups = OrderedGroups(changes, [key], order_by)
    changes = groups.sliced(changes)
    is_active = col("active")
    lagged_df = groups.annotate(
        changes,
        _before=lag("active", *attributes),
        **{
            f"_known_{name}": last_non_null(when(is_active, col(name)))
            for name in attributes
        },
    )
    # A repeated delete is always a no-op, so comparing with the previous change is enough.
    is_unchanged = col("_before").eqNullSafe(struct("active", *attributes))
    is_repeated_delete = ~is_active & col("_before.active").eqNullSafe(False)
    filled_attributes = {
        name: when(is_active, col(name)).otherwise(col(f"_known_{name}"))
        for name in attributes
    }
    effective_changes = (
        lagged_df.where(~(is_unchanged | is_repeated_delete))
        .withColumns(filled_attributes)
        .select(*changes.columns, col("_before.active").alias("was_active"))
    )
    versions = groups.annotate(
        effective_changes, version_no=row_number(), successor=lead(*validity_cols)
    )
    return versions.drop("_slice")


def get_latest_state(changes: DataFrame, key: str) -> DataFrame:
    """Return the maximum of every column for each key.

    When each column is a struct that starts with its change's log position, this is an idempotent,
    order-independent upsert over both changes and earlier results.
    """
    value_cols = [name for name in changes.columns if name != key]
    return changes.groupBy(key).agg(*[F.max(name).alias(name) for name in value_cols])


def join_as_of(
    events: DataFrame, versions: DataFrame, key: str, event_time: str, valid_from: str
) -> DataFrame:
    """Join each event to the highest ``version`` of its key with ``valid_from <= event_time``.

    ``versions`` has a struct column ``version`` whose first field is the version number. Events gain
    ``version`` and ``has_versions``. Both inputs are unioned into one timeline and scanned once,
    avoiding a range join that would pair every event of a key with every version of it.
    """
    timeline = union_all(
        [
            versions.select(
                key,
                *alias_columns(
                    _at=valid_from, _is_event="false", _tie=xxhash64("version")
                ),
                when(col(valid_from).isNotNull(), col("version")).alias("_begun"),
            ),
            events.select(
                "*",
                *alias_columns(
                    _at=event_time, _is_event="true", _tie=xxhash64(*events.columns)
                ),
            ),
        ]
    )
    # A sentinel row sorts first per key, setting has_versions even for events before any version.
    sentinels = versions.select(key).distinct().withColumn("_is_event", lit(False))
    groups = OrderedGroups(timeline, [key], ["_at", "_is_event", "_tie"])
    return (
        groups.annotate(
            union_all([timeline, sentinels]),
            version=running_max("_begun"),
            has_versions=running_max("NOT _is_event"),
        )
        .where("_is_event")
        .select(*events.columns, "version", "has_versions")
    )
