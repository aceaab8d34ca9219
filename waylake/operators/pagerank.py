"""Weighted PageRank using joins and aggregations.

Every node starts with a residual of 1. Each iteration adds the residual to the node's rank and
propagates its damped value along the edges; the remaining residual bounds the error. Every few
iterations, the iterates are combined with the weights that minimise the residual (reduced rank
extrapolation), which saves about two thirds of the shuffles.
"""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from waylake.operators.skew import skew_join
from waylake.scratch import materialize, release

# The residuals before and after each of the iterations that run as one Spark job.
_RESIDUAL_COLUMNS = [f"moving_{step}" for step in range(11)]


def _propagate_residuals(ranks: DataFrame, links: DataFrame) -> DataFrame:
    """Add all ``_RESIDUAL_COLUMNS`` after the first. Each iteration takes one shuffle."""
    for current_col, next_col in itertools.pairwise(_RESIDUAL_COLUMNS):
        passthrough = (
            f"sum(if(share IS NULL, {name}, 0)) AS {name}" for name in ranks.columns[1:]
        )
        sums = map(
            expr,
            [*passthrough, f"coalesce(sum({current_col} * share), 0) AS {next_col}"],
        )
        ranks = (
            links.join(ranks, "node").groupBy(col("target").alias("node")).agg(*sums)
        )
    return ranks


def _combine_iterates(iterates: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Average the ranks and residuals across iterations, weighted by ``coefficients``."""

    def weighted_sum_sql(weights: np.ndarray) -> str:
        return " + ".join(
            f"{weight}D * {name}" for weight, name in zip(weights, _RESIDUAL_COLUMNS)
        )

    rank_delta = weighted_sum_sql(1 - coefficients.cumsum())
    return iterates.selectExpr(
        "node",
        f"rank + {rank_delta} AS rank",
        f"{weighted_sum_sql(coefficients)} AS moving_0",
    )


def _solve_extrapolation_weights(iterates: DataFrame) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimise the sum of squared residuals."""
    rows, columns = np.triu_indices(len(_RESIDUAL_COLUMNS))
    sums = (
        f"coalesce(sum({_RESIDUAL_COLUMNS[i]} * {_RESIDUAL_COLUMNS[j]}), 0)"
        for i, j in zip(rows, columns)
    )
    gram = np.zeros((len(_RESIDUAL_COLUMNS),) * 2)
    gram[rows, columns] = gram[columns, rows] = iterates.selectExpr(*sums).first()
    regularised = gram / (gram.trace() or 1) + 1e-13 * np.eye(len(_RESIDUAL_COLUMNS))
    weights = np.linalg.solve(regularised, np.ones(len(_RESIDUAL_COLUMNS)))
    return weights / weights.sum()


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute a ``score`` per ``node`` from ``edges`` of ``source``, ``target`` and ``weight``.

    Scores sum to 1, and dangling nodes redistribute theirs among all nodes. That only scales the
    solution, so it is omitted from the iterations and restored by normalising. Iteration stops
    once the residual is at most ``tolerance`` times the total rank.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = skew_join(edges, out_weights, "source").select(
        "source", "target", (damping * col("weight") / col("total")).alias("share")
    )
    # A self-loop with a null share carries each node's values into the next iteration.
    self_loops = nodes.selectExpr("node", "node", "double(NULL)")
    links = materialize(
        transitions.union(self_loops).withColumnRenamed("source", "node")
    ).hint("merge")

    def measure_convergence(ranks: DataFrame) -> tuple[float, float, DataFrame]:
        return (
            *ranks.selectExpr("sum(abs(moving_0))", "sum(rank)").fillna(0).first(),
            ranks,
        )

    ranks, iterates = nodes.selectExpr("node", "0D AS rank", "1D AS moving_0"), None
    while True:
        previous, iterates = iterates, materialize(_propagate_residuals(ranks, links))
        release(previous)
        # The last iterate always reduces the residual, so taking the better one ensures convergence.
        candidate_weights = (
            _solve_extrapolation_weights(iterates),
            np.eye(len(_RESIDUAL_COLUMNS))[-1],
        )
        results = (
            measure_convergence(_combine_iterates(iterates, weights))
            for weights in candidate_weights
        )
        residual, total_rank, ranks = min(results, key=lambda result: result[0])
        if residual <= tolerance * total_rank:
            return ranks.select(
                "node", (col("rank") / (total_rank or 1.0)).alias("score")
            )
