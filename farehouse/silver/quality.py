"""Data quality outputs: quarantined rows, per-rule metrics and row count reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr, lit, try_divide

from farehouse.functions.columns import alias_columns, total, sum_money
from farehouse.functions.keys import surrogate_key
from farehouse.operators import rules
from farehouse.operators.counting import row_counts
from farehouse.operators.frames import create_literal_table, union_all
from farehouse.session import map_parallel
from farehouse.settings import DECLINED_CODES, Settings
from farehouse.silver.feeds import get_feeds
from farehouse.silver.staging import validate_rows
from farehouse.sources.specs import ORIGIN_KEY


def build_rule_catalog(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return the enabled rules for each feed, with their severity and description."""
    rows = [
        (name, rule.name, severity, rule.description)
        for name, feed in get_feeds(settings).items()
        for severity, feed_rules in (
            (rules.REJECT, feed.reject_rules),
            (rules.WARN, feed.warnings),
        )
        for rule in feed_rules
    ]
    schema = "source_name string, rule_name string, severity string, description string"
    return create_literal_table(spark, rows, schema)


def union_feeds(feed_dfs: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns across feeds, adding each feed's name as ``source_name``."""
    return union_all(
        df.select(lit(name).alias("source_name"), *columns)
        for name, df in feed_dfs.items()
    )


def quarantine(staged: Mapping[str, DataFrame], settings: Settings) -> DataFrame:
    """Return rejected rows from all feeds, with rejection reasons and the original row as JSON."""
    rows = union_feeds(
        staged, *ORIGIN_KEY, "reject_rules", "original_row", "_ingested_at"
    )
    # Safe to broadcast: the catalog has a few dozen rows, all defined in code.
    catalog = build_rule_catalog(rows.sparkSession, settings).withColumnRenamed(
        "rule_name", "main_rule"
    )
    return (
        rules.filter_rejected(rows)
        .join(broadcast(catalog), ["source_name", "main_rule"], "left")
        .select(
            "source_name",
            *ORIGIN_KEY,
            surrogate_key("source_name", *ORIGIN_KEY).alias("quarantine_sk"),
            "main_rule",
            "reject_rules",
            "description",
            "original_row",
            "_ingested_at",
        )
    )


def quarantine_from_bronze(
    bronze: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    """Build the quarantine table directly from Bronze, without evaluating warning rules."""
    feeds = get_feeds(settings)
    spark = next(iter(bronze.values())).sparkSession
    validated = map_parallel(
        spark, lambda name: validate_rows(bronze[name], feeds[name], settings), bronze
    )
    return quarantine(dict(zip(bronze, validated, strict=True)), settings)


def count_quarantined_by_reason(quarantined: DataFrame) -> DataFrame:
    """Count quarantined rows and their distinct source files per feed and main rule."""
    return quarantined.groupBy("source_name", "main_rule", "description").agg(
        *alias_columns(row_count="count(*)", file_count="count(DISTINCT _file_hash)")
    )


def rule_counts(staged: Mapping[str, DataFrame], settings: Settings) -> DataFrame:
    """Count evaluated, affected and quarantined rows per feed and rule, including zero counts."""
    # A feed has few distinct combinations of violated rules, so pre-aggregate before the join.
    violation_counts = (
        union_feeds(staged, "reject_rules", "warn_rules")
        .groupBy("source_name", "reject_rules", "warn_rules")
        .count()
    )
    is_violated = "find_in_set(rule_name, concat(reject_rules, ',', warn_rules)) > 0"
    is_main_rule = "rule_name = substring_index(reject_rules, ',', 1)"
    counts = (
        build_rule_catalog(violation_counts.sparkSession, settings)
        .join(violation_counts, "source_name", "left")
        .groupBy("source_name", "rule_name", "severity")
        .agg(
            *alias_columns(
                evaluated=total("count"),
                affected=total(f"IF({is_violated}, count, 0)"),
                quarantined=total(f"IF({is_main_rule}, count, 0)"),
            )
        )
    )
    affected_pct = try_divide(col("affected").cast("decimal(19,0)") * 100, "evaluated")
    return counts.withColumn("affected_pct", affected_pct.cast("decimal(6,3)"))


def reconcile_row_counts(
    bronze: Mapping[str, DataFrame],
    accepted: Mapping[str, DataFrame],
    quarantined: DataFrame,
    counted: Sequence[DataFrame] = (),
) -> DataFrame:
    """Reconcile Bronze row counts with accepted plus quarantined rows, per feed and in ``total``.

    ``counted`` supplies ``source_name`` and ``accepted_rows`` for feeds omitted from ``accepted``.
    """
    counts = [
        row_counts(bronze, "source_name", "bronze_rows"),
        row_counts(accepted, "source_name", "accepted_rows"),
        *counted,
        quarantined.groupBy("source_name").agg(count("*").alias("quarantined_rows")),
    ]
    count_columns = ("bronze_rows", "accepted_rows", "quarantined_rows")
    return (
        union_all(counts)
        .rollup("source_name")
        .agg(*[total(column).alias(column) for column in count_columns])
        .fillna({"source_name": "total"})
        .withColumn(
            "difference", expr("bronze_rows - accepted_rows - quarantined_rows")
        )
    )


def declined_payment_impact(
    accepted_payments: DataFrame, declined_codes: Sequence[str] = DECLINED_CODES
) -> DataFrame:
    """Compute daily bus boardings and revenue before and after excluding declined payments."""
    is_declined = col("kind").isin(*declined_codes).eqNullSafe(True)
    payments = accepted_payments.withColumn("is_declined", is_declined)
    return payments.groupBy(col("ts_local").cast("date").alias("event_date")).agg(
        *alias_columns(
            accepted_before="count(*)",
            declined="count_if(is_declined)",
            accepted_after="count_if(NOT is_declined)",
            amount_before=sum_money(),
            amount_after=sum_money("IF(is_declined, 0, amount)"),
        )
    )
