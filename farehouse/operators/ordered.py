"""Skew-tolerant window functions.

A Spark window sorts each group in one task, so a card with a third of all rows would stall the job.
``OrderedGroups`` splits such groups into consecutive slices, evaluates the window within each slice,
and carries state between slices through a small broadcast table. The results match those of a
regular window, which is used directly when no group is skewed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from farehouse.functions.columns import Expression, alias_columns, to_column
from farehouse.storage.scratch import materialize

# Session setting: a group of at most this many rows is never split.
MIN_GROUP_ROWS_SETTING = "spark.farehouse.minRowsToSliceGroup"
_MIN_GROUP_ROWS = 20_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16
_MAX_SLICES = 20_000


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed for evaluation across slices.

    Attributes:
        within: evaluates the function over the rows of one slice.
        summary: aggregates one slice, given a struct of the order columns.
        carried: computes a slice's carry-over value from the other slices' summaries.
        combine: merges the results of ``within`` and ``carried`` into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag(*columns: Expression) -> WindowScan:
    """Return the previous row's columns as a struct, or null for a group's first row."""
    value = struct(*columns)
    return WindowScan(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        carried=lambda summary, window: F.lag(summary).over(window),
    )


def lead(*columns: Expression) -> WindowScan:
    """Return the next row's columns as a struct, or null for a group's last row."""
    value = struct(*columns)
    return WindowScan(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        carried=lambda summary, window: F.lead(summary).over(window),
    )


def last_non_null(expression: Expression) -> WindowScan:
    """Return the last non-null value up to and including the current row."""
    value = to_column(expression)
    return WindowScan(
        within=lambda window: last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carried=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def running_max(expression: Expression) -> WindowScan:
    """Return the maximum non-null value up to and including the current row."""
    return _running_aggregate(F.max, greatest, to_column(expression))


def running_min(expression: Expression) -> WindowScan:
    """Return the minimum non-null value up to and including the current row."""
    return _running_aggregate(F.min, least, to_column(expression))


def _running_aggregate(
    aggregate: Callable, combine: Callable, value: Column
) -> WindowScan:
    return WindowScan(
        within=lambda window: aggregate(value).over(_running_frame(window)),
        summary=lambda sort_key: aggregate(value),
        carried=lambda summary, window: aggregate(summary).over(
            _preceding_frame(window)
        ),
        combine=combine,
    )


def row_number() -> WindowScan:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return WindowScan(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda sort_key: count("*"),
        carried=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda slice_row_number, offset: slice_row_number
        + coalesce(offset, lit(0)),
    )


@dataclass(frozen=True)
class BoundarySample:
    """A sample for choosing slice boundaries. Its size scales with the task count, not the input.

    Attributes:
        rows: the sample, or None if the input is too small for any group to need splitting.
        fair_share: the number of sampled rows that corresponds to ``task_rows`` input rows.
        row_count: the total number of input rows.
        task_rows: the target number of rows per task. Only larger groups need splitting.
    """

    rows: DataFrame | None
    fair_share: float
    row_count: int = 0
    task_rows: float = 0

    @classmethod
    def of(cls, rows: DataFrame, row_count: int | None = None) -> BoundarySample:
        """Sample a DataFrame lazily, counting it first unless ``row_count`` is given."""
        conf = rows.sparkSession.conf
        n_tasks = min(
            int(conf.get("spark.sql.shuffle.partitions")),
            _MAX_SLICES // _SLICES_PER_TASK,
        )
        split_threshold = int(conf.get(MIN_GROUP_ROWS_SETTING, str(_MIN_GROUP_ROWS)))
        row_count = rows.count() if row_count is None else row_count
        rows_per_task = max(row_count / n_tasks, split_threshold)
        if row_count <= rows_per_task:
            return cls(None, rows_per_task, row_count, rows_per_task)
        fraction = min(1.0, _SLICES_PER_TASK * _SAMPLES_PER_SLICE / rows_per_task)
        sampled = rows.sample(fraction=fraction, seed=0)
        return cls(sampled, rows_per_task * fraction, row_count, rows_per_task)

    def stored(self, transform: Callable[[DataFrame], DataFrame]) -> BoundarySample:
        """Apply ``transform`` to the sample and materialize it for reuse across split plans."""
        return (
            self
            if self.rows is None
            else replace(self, rows=materialize(transform(self.rows)))
        )


class OrderedGroups:
    """Ordered groups of rows, with a plan for splitting skewed groups into slices.

    The constructor counts and samples ``rows``, so pass a cheap DataFrame or a ``BoundarySample``.
    Sampling only determines the boundaries; results include every row. The plan can be reused for
    any DataFrame with the same key and order columns, such as a filtered or enriched ``rows``.

    Args:
        keys: the grouping columns; nulls compare equal. If empty, all rows form one group.
        order: the sort columns, ascending with nulls first. They should be unique within a
            group, since tied rows cannot be split across slices.
    """

    def __init__(
        self,
        rows: DataFrame | BoundarySample,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        self._keys = list(keys)
        self._order = list(order)
        self._group_hash = xxhash64(lit(0), *keys)
        self._place = struct(self._group_hash.alias("_hash"), *order)
        self._cuts = self._plan_cuts(
            rows if isinstance(rows, BoundarySample) else BoundarySample.of(rows)
        )

    def is_cut(self) -> Column:
        """Return whether a row belongs to a group that is split into slices."""
        return self._group_hash.isin(
            sorted({boundary["_hash"] for boundary in self._cuts})
        )

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice`` if any group is split, so that several ``annotate`` calls share a shuffle.

        A row's slice is the number of boundaries at or before it, found by binary search: each step
        checks one level of the search tree and adds one bit. The boundaries are literals in the
        query plan, so slice assignment is deterministic across task retries.
        """
        if not self._cuts or "_slice" in rows.columns:
            return rows
        rows = rows.withColumns(
            {"_place": when(self.is_cut(), self._place), "_slice": lit(0)}
        )
        boundaries_type = ArrayType(rows.schema["_place"].dataType)
        for bit in reversed(range(len(self._cuts).bit_length())):
            level = from_json(
                lit(json.dumps(self._cuts[2**bit - 1 :: 2 << bit])), boundaries_type
            )
            is_at_or_after = (get(level, "_slice") <= col("_place")).eqNullSafe(True)
            rows = rows.withColumn(
                "_slice", col("_slice") * 2 + is_at_or_after.cast("int")
            )
        return rows.drop("_place")

    def apart(self, rows: DataFrame) -> list[tuple[OrderedGroups, DataFrame]]:
        """Return separate (plan, rows) pairs for the unsplit groups and any split groups.

        An unsplit group stays in the task that annotated it, so aggregating it needs no second shuffle.
        """
        if not self._cuts:
            return [(self, rows)]
        unsplit = OrderedGroups(BoundarySample(None, 0), self._keys, self._order)
        return [
            (unsplit, rows.where(~self.is_cut())),
            (self, rows.where(self.is_cut())),
        ]

    def annotate(self, rows: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column per scan."""
        if not self._cuts:
            return self._within(rows, self._keys, scans)
        sliced = self.sliced(rows)
        group_key = when(self.is_cut(), struct(lit(0), *self._keys)).alias("_group")
        combined = {
            name: scan.combine(col(name), col("_carried")[name])
            for name, scan in scans.items()
        }
        return (
            self._within(sliced, [*self._keys, "_slice"], scans)
            .select("*", group_key)
            .join(
                broadcast(self._handovers(sliced, group_key, scans)),
                ["_group", "_slice"],
                "left",
            )
            .select(*rows.columns, *alias_columns(**combined))
        )

    def _within(
        self, rows: DataFrame, keys: list[str], scans: dict[str, WindowScan]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self._order)
        return rows.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )

    def _handovers(
        self, sliced: DataFrame, group_key: Column, scans: dict[str, WindowScan]
    ) -> DataFrame:
        """Compute carry-over values for each slice of a split group: at most two rows per boundary."""
        sort_key = struct(*self._order)
        window = Window.partitionBy("_group").orderBy("_slice")
        carried = {
            name: scan.carried(col(name), window) for name, scan in scans.items()
        }
        return (
            sliced.where(self.is_cut())
            .groupBy("_slice", group_key)
            .agg(
                *alias_columns(
                    **{name: scan.summary(sort_key) for name, scan in scans.items()}
                )
            )
            .select(
                "_group", "_slice", struct(*alias_columns(**carried)).alias("_carried")
            )
        )

    def _plan_cuts(self, sample: BoundarySample) -> list[dict]:
        """Return sorted slice boundaries for the groups that exceed the target rows per task."""
        if sample.rows is None:
            return []
        samples_per_slice = max(1, round(sample.fair_share / _SLICES_PER_TASK))
        group_window = Window.partitionBy("place._hash")
        rank_and_size = {
            "rank": F.row_number().over(group_window.orderBy("place")),
            "size": count("*").over(group_window),
        }
        boundaries = (
            sample.rows.select(self._place.alias("place"))
            .withColumns(rank_and_size)
            .where(f"size > {sample.fair_share} AND rank % {samples_per_slice} = 0")
        )
        return json.loads(
            boundaries.selectExpr("to_json(sort_array(collect_set(place)))").first()[0]
        )
