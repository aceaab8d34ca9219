"""Two-dimensional k-means, with multiple restarts sharing each pass over the data.

In each pass, tasks compute partial sums per restart and cluster, which Spark then aggregates. Each
restart runs one Lloyd iteration and, while it has fewer than k centres, samples another as in
k-means++ (Arthur and Vassilvitskii, 2007). Only per-cluster results are collected to the driver.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, xxhash64

from waylake.scratch import materialize

Centres = list[tuple[float, float]]

_SUM_COLUMNS = ("weight", "pull_y", "pull_x", "squared")
_SAMPLE_COLUMNS = ("ticket", "y", "x")


class _RunResult(NamedTuple):
    cost: float
    centres: Centres


def _cluster_sums(points: pd.DataFrame, centres: Centres, seed: int) -> np.ndarray:
    """Return one row per cluster: its index, ``_SUM_COLUMNS`` and the batch's ``_SAMPLE_COLUMNS``.

    Taking the minimum sampling key (``ticket``) selects a point with probability proportional to
    its weight times its squared distance to the nearest centre.
    """
    y, x, weight, point_hash = (
        points[name].to_numpy() for name in ("y", "x", "weight", "lot")
    )
    centre_y, centre_x = np.array(centres).T
    labels = ((y[:, None] - centre_y) ** 2 + (x[:, None] - centre_x) ** 2).argmin(
        axis=1
    )
    dy = y - centre_y[labels]
    dx = x - centre_x[labels]
    costs = weight * (dy**2 + dx**2)
    uniform = ((pd.util.hash_array(point_hash ^ seed) >> 12) + 0.5) / 2**52
    sample_keys = np.divide(
        -np.log(uniform), costs, out=np.full(len(y), np.inf), where=costs > 0
    )
    summands = weight, weight * dy, weight * dx, costs
    sums = (np.bincount(labels, values, len(centres)) for values in summands)
    sample = (
        np.full(len(centres), values[sample_keys.argmin()])
        for values in (sample_keys, y, x)
    )
    return np.column_stack([np.arange(len(centres)), *sums, *sample])


def _collect_cluster_stats(
    points: DataFrame, runs: dict[int, Centres], step: int
) -> pd.DataFrame:
    """Collect the sums and sampled point for each run's non-empty clusters in a single pass."""
    columns = ["run", "cluster", *_SUM_COLUMNS, *_SAMPLE_COLUMNS]

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            partial_sums = [
                np.insert(
                    _cluster_sums(batch, centres, step << 32 | run), 0, run, axis=1
                )
                for run, centres in runs.items()
            ]
            yield pd.DataFrame(np.concatenate(partial_sums), columns=columns)

    return (
        points.mapInPandas(
            aggregate_batches, ", ".join(f"{name} double" for name in columns)
        )
        .groupBy("run", "cluster")
        .agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            F.min(struct(*_SAMPLE_COLUMNS)).alias("draw"),
        )
        .where("weight > 0")
        .selectExpr("int(run)", "int(cluster)", *_SUM_COLUMNS, "draw.*")
        .toArrow()
        .to_pandas()
    )


def _fit_centres(points: DataFrame, k: int, restarts: int, tolerance: float) -> Centres:
    """Run all restarts to convergence and return the centres with the lowest cost.

    A restart converges when an iteration's relative cost reduction is at most ``tolerance``.
    """
    runs = dict.fromkeys(range(restarts), [(0.0, 0.0)])
    results = dict.fromkeys(runs, _RunResult(math.inf, [(0.0, 0.0)]))
    for step in itertools.count():
        current_runs, runs = runs, {}
        for run, clusters in _collect_cluster_stats(points, current_runs, step).groupby(
            "run"
        ):
            centres = np.array(current_runs[run])[clusters["cluster"]]
            previous_cost = results[run].cost
            cost = clusters["squared"].sum()
            results[run] = _RunResult(cost, sorted(map(tuple, centres.tolist())))
            shifts = clusters[["pull_y", "pull_x"]].div(clusters["weight"], axis=0)
            new_centres = centres + shifts.to_numpy()
            if len(centres) < k and cost > 0:
                new_centres = np.vstack(
                    [new_centres, clusters.nsmallest(1, "ticket")[["y", "x"]]]
                )
            if len(new_centres) > len(centres) or cost < previous_cost * (
                1 - tolerance
            ):
                runs[run] = sorted(map(tuple, new_centres.tolist()))
        if not runs:
            return min(results.values()).centres


def _assign_clusters(points: DataFrame, centres: Centres) -> DataFrame:
    """Add each point's nearest centre and the ``squared`` distance to it; ties go to the first."""
    candidates = (
        f"struct(pow(y - {y}D, 2) + pow(x - {x}D, 2) AS squared, {cluster_no} AS cluster_no,"
        f" {y}D AS centre_y, {x}D AS centre_x)"
        for cluster_no, (y, x) in enumerate(centres, start=1)
    )
    nearest = expr(f"array_min(array({', '.join(candidates)}))")
    return points.withColumn("nearest", nearest).select(*points.columns, "nearest.*")


def kmeans(
    points: DataFrame, k: int, restarts: int = 32, tolerance: float = 1e-4
) -> DataFrame:
    """Fit ``k`` centres to points with finite ``y`` and ``x``, or one per distinct point if fewer.

    Returns one row per centre: ``cluster_no`` (1-based, ordered by ``y`` then ``x``), ``y``, ``x``,
    the point count ``points`` (never zero) and the within-cluster sum of squares ``squared``.
    """
    distinct_points = points.groupBy("y", "x").agg(count("*").alias("weight"))
    points = materialize(distinct_points.withColumn("lot", xxhash64("y", "x")))
    return (
        _assign_clusters(points, _fit_centres(points, k, restarts, tolerance))
        .groupBy("cluster_no", col("centre_y").alias("y"), col("centre_x").alias("x"))
        .agg(F.sum("weight").alias("points"), expr("sum(weight * squared) AS squared"))
    )
