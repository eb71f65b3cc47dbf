"""Profile the registry change log: key formats, ordering and operation sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from farehouse.functions.columns import alias_columns, percent, total, global_window
from farehouse.functions.keys import NO_CARD, is_well_formed
from farehouse.operators.frames import union_all
from farehouse.operators.ordered import OrderedGroups, lag, row_number
from farehouse.silver.feeds import parse_operation
from farehouse.silver.registry import CHANGE_ORDER
from farehouse.sources.specs import FILE_HASH, LINE_NUMBER
from farehouse.storage.scratch import materialize

_OPS_PER_CHUNK = 1024


def profile_change_log(raw_log: DataFrame) -> DataFrame:
    """Count raw changes, distinct keys and null payloads by key format and operation."""
    key_pattern = (
        when(col("tarjeta") == NO_CARD, NO_CARD)
        .when(is_well_formed("tarjeta", "TM"), "TC-########")
        .when(is_well_formed("tarjeta", "MR"), "MR#######")
        .otherwise("OTRO")
    )
    changes = raw_log.withColumns(
        {
            "key_pattern": key_pattern,
            "op": coalesce(parse_operation("op"), lit("UNKNOWN")),
        }
    )
    grouped = changes.groupingSets(
        [["key_pattern", "op"], ["key_pattern"]], "key_pattern", "op"
    )
    return grouped.agg(
        *alias_columns(
            row_count="count(*)",
            distinct_keys="count(DISTINCT tarjeta)",
            null_profile="count_if(perfil IS NULL)",
            null_zone="count_if(zona_residencia IS NULL)",
            null_state="count_if(estado IS NULL)",
            no_body="count_if(coalesce(perfil, zona_residencia, estado) IS NULL)",
        )
    ).fillna({"op": "ALL"})


def audit_change_order(accepted_changes: DataFrame) -> DataFrame:
    """Compare ``seq`` and ``commit_ts`` as ordering columns, counting the anomalies under each."""
    changes = accepted_changes.withColumn("untimed", col("commit_ts").isNull())
    by_line = OrderedGroups(changes, [FILE_HASH], [LINE_NUMBER])
    by_seq = OrderedGroups(changes, ["card"], CHANGE_ORDER)
    by_commit_ts = OrderedGroups(
        changes, ["card"], ["untimed", "commit_ts", *CHANGE_ORDER]
    )
    changes = by_line.annotate(changes, line_before=lag("seq", "commit_ts"))
    changes = by_seq.annotate(changes, step_by_seq=row_number())
    changes = by_commit_ts.annotate(changes, step_by_commit_ts=row_number())
    step_columns = ["step_by_seq", "step_by_commit_ts"]
    changes = materialize(
        changes.select("card", "op", "seq", "commit_ts", "line_before", *step_columns)
    )
    return union_all(_audit_order(changes, column) for column in ("seq", "commit_ts"))


def _audit_order(changes: DataFrame, order_column: str) -> DataFrame:
    # Compare the two operation sequences by joining on position, to avoid collecting either one.
    in_seq_order = changes.selectExpr("card", "step_by_seq AS step", "op AS op_by_seq")
    aligned_changes = changes.withColumn("step", col(f"step_by_{order_column}")).join(
        in_seq_order, ["card", "step"]
    )
    card_metrics = {
        "card_ties": f"count({order_column}) - count(DISTINCT {order_column})",
        "inversions": f"count_if({order_column} < line_before.{order_column})",
        "no_initial_insert": "any(step = 1 AND op != 'INSERT')",
        "repeated_insert": "count_if(op = 'INSERT') > 1",
        "repeated_delete": "count_if(op = 'DELETE') > 1",
        "change_after_delete": (
            "max(IF(op != 'DELETE', step, NULL)) > min(IF(op = 'DELETE', step, NULL))"
        ),
        "other_pattern": "any(op != op_by_seq)",
        "other_last_op": "max(IF(op != op_by_seq, step, NULL)) = max(step)",
    }
    global_metrics = {
        "missing": f"count_if({order_column} IS NULL)",
        "repeats": f"count({order_column}) - count(DISTINCT {order_column})",
    }
    metric_dfs = [
        changes.agg(*alias_columns(**global_metrics)),
        aligned_changes.groupBy("card").agg(*alias_columns(**card_metrics)),
    ]
    totals = {
        name: total(f"bigint({name})") for name in (*global_metrics, *card_metrics)
    }
    return union_all(metric_dfs).agg(
        *alias_columns(order_column=lit(order_column), **totals)
    )


def _concat_ordered(column: str, by: str) -> Column:
    return array_join(sort_array(collect_list(struct(by, column)))[column], ">")


def change_op_patterns(
    accepted_changes: DataFrame, top_n: int = 15, ops_per_chunk: int = _OPS_PER_CHUNK
) -> DataFrame:
    """Return the most common per-card operation sequences, such as ``INSERT>UPDATE>DELETE``.

    Sequences are never truncated, so a hot key's sequence could exceed a task's memory. They are
    therefore grouped by their first chunk and a hash of all chunks, and only the candidates for the
    top ``top_n`` are concatenated in full.
    """
    numbered_changes = OrderedGroups(accepted_changes, ["card"], CHANGE_ORDER).annotate(
        accepted_changes, step=row_number()
    )
    chunks = materialize(
        numbered_changes.groupBy(
            "card", *alias_columns(chunk=f"(step - 1) DIV {ops_per_chunk}")
        ).agg(_concat_ordered("op", by="step").alias("text"))
    )
    digest = (
        "struct(bit_xor(xxhash64(1, chunk, text)), bit_xor(xxhash64(2, chunk, text)))"
    )
    patterns = (
        chunks.groupBy("card")
        .agg(*alias_columns(head="max(IF(chunk = 0, text, NULL))", digest=digest))
        .groupBy("head", "digest")
        .agg(*alias_columns(cards="count(*)", card="min(card)"))
        .withColumn("standing", expr("struct(-cards AS fewer, head)"))
    )
    rank_cutoff = (
        patterns.orderBy("standing").limit(top_n).agg(F.max("standing")).scalar()
    )
    candidates = patterns.where(col("standing") <= rank_cutoff)
    sort_order = [desc("cards"), col("op_pattern")]
    total_cards = chunks.agg(count_if(col("chunk") == 0)).scalar()
    return (
        chunks.join(candidates.select("card", "cards"), "card")
        .groupBy("card", "cards")
        .agg(_concat_ordered("text", by="chunk").alias("op_pattern"))
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            F.row_number().over(global_window().orderBy(*sort_order)).alias("place"),
            "op_pattern",
            "cards",
            percent("cards", total_cards).alias("share_pct"),
        )
    )
