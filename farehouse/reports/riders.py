"""Reports on rider activity, cross-operator travel and the validity of linking cards by number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size, struct

from farehouse.functions.columns import (
    alias_columns,
    percent,
    safe_divide,
    global_window,
)
from farehouse.gold.aggregates import collect_operators
from farehouse.gold.transfers import TIMELINE_COLUMNS, transfers
from farehouse.operators.frames import union_all
from farehouse.operators.joins import lookup
from farehouse.operators.ordered import OrderedGroups, row_number
from farehouse.operators.pagerank import pagerank
from farehouse.session import map_parallel
from farehouse.settings import TRANSFER_MINUTES
from farehouse.silver.identity import OPERATOR_ONLY, SHARED_NUMBER
from farehouse.silver.timelines import with_packed_keys
from farehouse.storage.scratch import materialize

# Offset of the circular shift that the placebo test applies to the sorted person IDs.
PLACEBO_SHIFT = 7919


def multimode_share(events: DataFrame) -> DataFrame:
    """Count persons by number of operators used, with and without linking cards by number."""
    identity_rules = f"'{SHARED_NUMBER}', person_id, '{OPERATOR_ONLY}', rider_sk"
    counts = (
        events.groupBy("rider_sk", "person_id", "operator_code")
        .count()
        .selectExpr(
            "operator_code",
            "count",
            f"stack(2, {identity_rules}) AS (identity_rule, person)",
        )
        .groupBy("identity_rule", "person")
        .agg(*alias_columns(n_modes=size(collect_operators()), rides="sum(count)"))
        .groupBy("identity_rule", "n_modes")
        .agg(*alias_columns(persons="count(*)", boardings="sum(rides)"))
    )
    rule_window = Window.partitionBy("identity_rule")
    total_persons = F.sum("persons").over(rule_window)
    multimode_persons = F.sum(expr("IF(n_modes > 1, persons, 0)")).over(rule_window)
    return counts.withColumns(
        {
            "share_pct": percent("persons", total_persons),
            "multimode_pct": percent(multimode_persons, total_persons),
        }
    )


def active_rider_summary(features: DataFrame) -> DataFrame:
    """Summarize 30-day active riders and average rider metrics in one row.

    The median is exact. Spark keeps one counter per distinct trip count, and cardinality is low.
    """
    active_count = "count_if(trips_30d >= 1)"
    return features.agg(
        *alias_columns(
            cutoff_date="max(cutoff_date)",
            persons="count(*)",
            active_30d=active_count,
            active_pct=percent(active_count, "count(*)"),
            mean_trips="avg(trips_total)",
            median_trips="median(trips_total)",
            mean_modes="avg(n_modes)",
            mean_spend=safe_divide("sum(total_spend)", "count(*)"),
            peak_pct="100 * avg(peak_share)",
        )
    )


def transfer_pairs(inferred_transfers: DataFrame) -> DataFrame:
    """Sum inferred transfers per operator pair, with each pair's share and busiest hour."""
    return inferred_transfers.groupBy("from_operator", "to_operator").agg(
        *alias_columns(
            transfers="sum(transfers)",
            share_pct=percent(
                "sum(transfers)", F.sum(F.sum("transfers")).over(global_window())
            ),
            busiest_hour="min_by(event_hour, struct(-transfers, event_hour))",
        )
    )


def identity_placebo_test(
    events: DataFrame,
    transfer_minutes: int = TRANSFER_MINUTES,
    shift: int = PLACEBO_SHIFT,
) -> DataFrame:
    """Return one row comparing transfer counts for real and deliberately mismatched identities.

    In the placebo, each person keeps their BRT boardings and is assigned another person's non-BRT
    boardings. If matching card numbers were unrelated, the ratio would be near 1. ``events``
    should be a materialized table.
    """
    spark = events.sparkSession
    real_df = with_packed_keys(events.select(*TIMELINE_COLUMNS))
    persons = materialize(real_df.select("person_id").distinct())
    person_count = persons.count()
    ranked = OrderedGroups(persons, [], ["person_id"]).annotate(
        persons, rank=row_number()
    )
    shifted_rank = (col("rank") - 1 + shift) % max(person_count, 1) + 1
    id_mapping = (
        ranked.withColumn("rank", shifted_rank)
        .join(ranked.withColumnRenamed("person_id", "stranger"), "rank")
        .drop("rank")
    )
    is_brt = col("operator_code").eqNullSafe("TM")
    remapped_df = lookup(real_df.where(~is_brt), materialize(id_mapping), ["person_id"])
    remapped_df = remapped_df.withColumn("person_id", col("stranger")).drop("stranger")

    def build_placebo() -> DataFrame:
        return real_df.where(is_brt).unionByName(
            materialize(remapped_df, compression="zstd")
        )

    def find_transfers(is_real: bool) -> DataFrame:
        boardings = real_df if is_real else build_placebo()
        return transfers(boardings, transfer_minutes).select(
            lit(is_real).alias("is_real")
        )

    counts = alias_columns(
        persons=lit(person_count).cast("bigint"),
        real_transfers="count_if(is_real)",
        placebo_transfers="count_if(NOT is_real)",
    )
    return (
        union_all(map_parallel(spark, find_transfers, [True, False]))
        .agg(*counts)
        .withColumn("ratio", safe_divide("real_transfers", "placebo_transfers"))
    )


def rank_transfer_hubs(
    events: DataFrame, transfer_minutes: int = TRANSFER_MINUTES
) -> DataFrame:
    """Score stations by PageRank over inferred transfers. ``events`` should be materialized."""
    edges = (
        transfers(with_packed_keys(events), transfer_minutes, recalled=["station_id"])
        .where("station_id IS NOT NULL AND before.station_id IS NOT NULL")
        .select(
            struct("before.operator_code", "before.station_id").alias("source"),
            struct("operator_code", "station_id").alias("target"),
        )
    )
    weighted_edges = edges.groupBy("source", "target").agg(count("*").alias("weight"))
    return pagerank(weighted_edges).select(
        "node.*",
        *alias_columns(
            transfers_in="weight_in", transfers_out="weight_out", hub_score="score"
        ),
    )
