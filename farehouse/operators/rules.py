"""Data quality rules, with helpers to flag and filter the rows that violate them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    find_in_set,
    lit,
    substring_index,
    when,
)

# Severity values as they are stored and reported.
REJECT = "rechazo"
WARN = "advertencia"


@dataclass(frozen=True)
class Rule:
    """A rule that a row violates when the SQL ``condition`` is true; null is not a violation."""

    name: str
    condition: str
    description: str


def list_violated_rules(rules: Iterable[Rule]) -> Column:
    """Return comma-separated names of violated rules in the given order, or an empty string."""
    return concat_ws(",", *[when(expr(rule.condition), rule.name) for rule in rules])


def passes_all_rules(rules: Iterable[Rule]) -> Column:
    """Return whether a row passes all rules. Use when the violated rule names are not needed."""
    return expr(
        " AND ".join(f"({rule.condition}) IS NOT TRUE" for rule in rules) or "true"
    )


def contains_rule(violations_col: str, rule: Rule) -> Column:
    """Return whether a column produced by ``list_violated_rules`` contains the rule."""
    return find_in_set(lit(rule.name), col(violations_col)) > 0


def filter_accepted(staged: DataFrame) -> DataFrame:
    """Return the rows that violate no reject rule."""
    return staged.where("reject_rules = ''")


def filter_rejected(staged: DataFrame) -> DataFrame:
    """Return the rejected rows, with their first violated reject rule as ``main_rule``."""
    return staged.where("reject_rules != ''").withColumn(
        "main_rule", substring_index("reject_rules", ",", 1)
    )
