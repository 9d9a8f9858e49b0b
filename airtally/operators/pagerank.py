"""Weighted PageRank, iterated to convergence with joins.

Up to normalization, the scores solve `score = 1 + W score`, where W distributes a node's damped
score over its outgoing edges; dangling nodes need no special case in this form. Fixed-point
iteration takes over a hundred shuffles for nine digits of precision. Instead, each pass propagates
the residual for a few steps and then takes the best linear combination of those steps. This is
reduced rank extrapolation (Sidi, "Vector extrapolation methods with applications to ... PageRank
computations", 2008).
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, expr, lit, struct

from airtally.operators.joins import broadcast_if_small, lookup_join
from airtally.sources.scratch import IterationState, materialize

_STEPS_PER_PASS = 10


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each `node` and its `score`, given edges from `src` to `dst` with a positive `weight`.

    The scores sum to 1, with a total error of at most about `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    transitions = materialize(
        _build_transitions(materialize(edges, "links"), damping), "moves"
    )
    nodes = transitions.filter("advance = 0").selectExpr(
        "node", "0D AS score", "1D AS residual"
    )
    transitions = broadcast_if_small(transitions)

    state = IterationState("pagerank")
    while True:
        history = state.advance(_compute_residual_history(nodes, transitions))
        # Also evaluate unit weights, so a pass never does worse than plain fixed-point iteration.
        candidates = [
            _apply_step_weights(weights)
            for weights in (_solve_step_weights(history), np.ones(_STEPS_PER_PASS))
        ]
        metrics = history.agg(
            *(
                struct(avg(F.abs(residual)), F.sum(score))
                for score, residual in candidates
            )
        ).first()
        (mean_residual, total_score), (score, residual) = min(
            zip(metrics, candidates), key=lambda pair: pair[0][0] or 0
        )
        if not mean_residual or mean_residual <= tolerance * (1 - damping):
            return history.select("node", (score / total_score).alias("score"))
        nodes = history.select("node", score.alias("score"), residual.alias("residual"))


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Build the damped transitions, plus a self-loop per node that retains each step's value."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    damped_weight = damping * col("weight") / col("total")
    damped_edges = lookup_join(edges, out_weights, ["src"]).select(
        "src", "dst", damped_weight, lit(1)
    )
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    transitions = damped_edges.union(nodes.select("node", "node", lit(1.0), lit(0)))
    return transitions.toDF("node", "next", "share", "advance").withColumn(
        "newest", lit(True)
    )


def _compute_residual_history(nodes: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return each node's `score` and its residuals `r0`, `r1`, ... under fixed-point iteration."""
    amounts = nodes.selectExpr(
        "node", "stack(2, -1, score, 0, residual) AS (step, amount)"
    )
    for step in range(_STEPS_PER_PASS):
        flagged = amounts.selectExpr("*", f"step = {step} AS newest")
        contributions = flagged.join(
            transitions, ["node", "newest"], "left"
        ).selectExpr(
            "coalesce(next, node) AS node",
            "step + coalesce(advance, 0) AS step",
            "amount * coalesce(share, 1) AS amount",
        )
        amounts = contributions.groupBy("node", "step").agg(
            expr("sum(amount) AS amount")
        )
    step_cols = {-1: "score"} | {
        step: f"r{step}" for step in range(_STEPS_PER_PASS + 1)
    }
    return amounts.groupBy("node").agg(
        *(
            expr(f"sum(if(step = {step}, amount, 0)) AS {name}")
            for step, name in step_cols.items()
        )
    )


def _solve_step_weights(history: DataFrame) -> np.ndarray:
    """Solve for the step weights that minimize the sum of squared residuals."""
    deltas = [f"(r{step} - r{step + 1})" for step in range(_STEPS_PER_PASS)]
    dot_products = history.selectExpr(
        *(f"sum({a} * {b})" for a in deltas for b in [*deltas, "r0"])
    ).first()
    normal_equations = np.array([product or 0.0 for product in dot_products]).reshape(
        len(deltas), -1
    )
    return np.linalg.lstsq(normal_equations[:, :-1], normal_equations[:, -1])[0]


def _apply_step_weights(weights: np.ndarray) -> tuple[Column, Column]:
    """Return the score and residual expressions after applying the weighted steps."""
    score_terms = [f"{weight:.17e} * r{step}" for step, weight in enumerate(weights)]
    residual_terms = [
        f"{weight:.17e} * (r{step} - r{step + 1})"
        for step, weight in enumerate(weights)
    ]
    return expr(" + ".join(["score", *score_terms])), expr(
        " - ".join(["r0", *residual_terms])
    )
