"""Helpers for projections, aggregates and ratios."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

Expression = Column | str


def to_column(expression: Expression) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Convert ``name=expression`` pairs to aliased columns for ``select`` or ``agg``."""
    return [
        to_column(expression).alias(name) for name, expression in expressions.items()
    ]


def safe_divide(numerator: Expression, denominator: Expression) -> Column:
    """Divide as doubles, returning null if the denominator is zero.

    Tables store only additive measures, so every mean is a ratio of sums computed at query time.
    """
    return try_divide(to_column(numerator).cast("double"), to_column(denominator))


def percent(numerator: Expression, denominator: Expression) -> Column:
    """Return the unrounded percentage, or null if the denominator is zero."""
    return safe_divide(to_column(numerator) * 100, denominator)


def sum_money(amount: Expression = "amount") -> Column:
    """Sum amounts exactly, returning the decimal type used for all monetary totals."""
    return F.sum(to_column(amount)).cast("decimal(20,2)")


def total(count: Expression) -> Column:
    """Sum counts, returning zero instead of null when there are no values."""
    return coalesce(F.sum(to_column(count)), lit(0))


def global_window() -> WindowSpec:
    """Return an unpartitioned window for grand totals and ranks.

    It runs in a single task. Use it only on aggregated data whose size is bounded by the transit
    network (hours, operators, zones), never on events.
    """
    return Window.partitionBy()
