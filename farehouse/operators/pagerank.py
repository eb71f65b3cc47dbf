"""Weighted PageRank that keeps edges and scores distributed regardless of graph size."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    lit,
    monotonically_increasing_id,
)

from farehouse.functions.columns import alias_columns
from farehouse.operators.frames import union_all
from farehouse.operators.joins import lookup
from farehouse.storage.scratch import materialize, delete_materialized

_ANDERSON_HISTORY_SIZE = 20


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute PageRank from distinct ``source``, ``target`` and ``weight`` rows; scores sum to 1.

    Dangling nodes (no outgoing edges) distribute their score uniformly. Iteration stops when the L1
    residual is below ``tolerance``. Each iteration joins scores to edges and is materialized.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``.
    """
    edges = materialize(edges)
    endpoints_expr = (
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, inward, outward)"
    )
    nodes = materialize(
        edges.selectExpr(endpoints_expr)
        .groupBy("node")
        .agg(*alias_columns(weight_in="sum(inward)", weight_out="sum(outward)"))
        .withColumn("id", monotonically_increasing_id())
    )
    sources = nodes.selectExpr("node AS source", "id AS source_id", "weight_out")
    targets = nodes.selectExpr("node AS target", "id AS target_id")
    transitions = materialize(
        lookup(lookup(edges, sources, ["source"]), targets, ["target"]).selectExpr(
            "source_id", "target_id", "weight / weight_out AS share"
        )
    )
    scores = _iterate(transitions, nodes, damping, tolerance)
    delete_materialized(edges, transitions)
    return nodes.join(scores, "id").drop("id")


def _iterate(
    transitions: DataFrame, nodes: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration with Anderson acceleration, which converges in far fewer iterations.

    Each iteration starts from the combination of recent results that minimizes the residual. Every
    node holds its recent results and residuals, newest first; only aggregates leave the executors.
    """
    n_nodes, n_dangling = nodes.agg(
        count("*"), count_if(col("weight_out") == 0)
    ).first()
    if not n_nodes:
        return nodes.selectExpr("id", "0D AS score")
    empty_array = array().cast("array<double>")
    initial_columns = alias_columns(
        is_dead_end="weight_out = 0", results=empty_array, moves=empty_array
    )
    state = materialize(nodes.select("id", *initial_columns))
    estimate = lit(1 / n_nodes)
    dangling_mass = n_dangling / n_nodes
    gram_matrix = np.zeros((0, 0))
    dangling_history = []
    for _ in range(math.ceil(math.log(tolerance / 2, damping))):
        history_size = min(len(gram_matrix), _ANDERSON_HISTORY_SIZE - 1)
        base_score = (1 - damping + damping * dangling_mass) / n_nodes
        metrics = alias_columns(
            moved="sum(abs(moves[0]))",
            stranded="sum(IF(is_dead_end, results[0], 0))",
            products=f"array({', '.join(f'sum(moves[0] * moves[{n}])' for n in range(history_size + 1))})",
        )
        observation = Observation()
        next_state = _run_iteration(
            transitions,
            state.withColumn("guess", estimate),
            damping,
            base_score,
            history_size,
        )
        previous_state = state
        state = materialize(next_state.observe(observation, *metrics))
        delete_materialized(previous_state)
        if observation.get["moved"] < tolerance:
            break
        gram_matrix = np.pad(gram_matrix[:history_size, :history_size], (1, 0))
        gram_matrix[0] = gram_matrix[:, 0] = observation.get["products"]
        dangling_history = [
            observation.get["stranded"],
            *dangling_history[:history_size],
        ]
        weights = _solve_anderson_weights(gram_matrix)
        estimate = _combine_results(weights)
        dangling_mass = float(weights @ dangling_history)
    return state.selectExpr("id", "results[0] AS score")


def _run_iteration(
    transitions: DataFrame,
    state: DataFrame,
    damping: float,
    base_score: float,
    history_size: int,
) -> DataFrame:
    source_scores = state.selectExpr("id AS source_id", "guess")
    contributions = lookup(transitions, source_scores, ["source_id"]).selectExpr(
        "target_id AS id", "guess * share AS received"
    )
    node_state = {
        name: first(name, ignorenulls=True) for name in state.drop("id").columns
    }
    score = coalesce(F.sum("received"), lit(0.0)) * damping + base_score
    return (
        union_all(
            [
                state,
                contributions.groupBy("id").agg(F.sum("received").alias("received")),
            ]
        )
        .groupBy("id")
        .agg(
            *alias_columns(
                is_dead_end=node_state["is_dead_end"],
                results=array_prepend(
                    F.slice(node_state["results"], 1, history_size), score
                ),
                moves=array_prepend(
                    F.slice(node_state["moves"], 1, history_size),
                    score - node_state["guess"],
                ),
            )
        )
    )


def _solve_anderson_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Given the residuals' Gram matrix, find weights summing to 1 that minimize their combined norm."""
    scale = np.diag(gram_matrix) ** -0.5
    cosines = gram_matrix * np.outer(scale, scale)
    weights = scale * np.linalg.solve(cosines + 1e-13 * np.eye(len(scale)), scale)
    return weights / weights.sum()


def _combine_results(weights: np.ndarray) -> Column:
    return expr(
        " + ".join(f"results[{n}] * {weight:.17e}" for n, weight in enumerate(weights))
    )
