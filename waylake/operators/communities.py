"""Modularity-based community detection, using iterative joins to merge adjacent communities.

In each iteration, every community selects the neighbour with the highest ratio of actual to
expected edge weight. When two select each other, the one with the higher weighted degree becomes a
merge target, and the communities that selected it merge into it as long as modularity increases.
Merges are greedy and never undone, so a final refinement phase moves individual nodes between
communities.

Results depend only on the edge weights and node ids, not on how the data is partitioned.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, greatest, least, xxhash64

from waylake.operators.frames import max_row_per_key
from waylake.operators.skew import skew_join
from waylake.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)


def _weighted_degrees(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("a").agg(F.sum("weight").alias("mass"))


def _merges(arcs: DataFrame, null_scale: float) -> DataFrame:
    """Return the pairs in which community ``a`` should merge into its neighbour ``b``.

    Under the null model, an edge's expected weight is ``null_scale`` times the product of its
    endpoints' weighted degrees (``mass``).
    """
    degrees = _weighted_degrees(arcs)
    scored_arcs = (
        arcs.where("a != b")
        .join(degrees.toDF("b", "b_mass"), "b")
        .join(degrees, "a")
        .withColumn("closeness", expr("weight / (mass * b_mass)"))
        .withColumn("lot", xxhash64(least("a", "b"), greatest("a", "b")))
    )
    candidates = scored_arcs.where(col("closeness") > null_scale)
    best = max_row_per_key(
        candidates, ["a"], ["closeness", "lot", "b", "weight", "mass", "b_mass"]
    )
    is_larger = "mass > b_mass OR mass = b_mass AND a > b"
    targets = best.where(is_larger).join(
        best.selectExpr("b AS a", "a AS b"), ["a", "b"], "semi"
    )
    merge_window = Window.partitionBy("b").orderBy(desc("closeness"), desc("lot"), "a")
    target_degree = col("b_mass") + F.sum("mass").over(merge_window) - col("mass")
    return (
        best.join(targets.selectExpr("a AS b"), "b", "semi")
        .withColumn("gains", col("weight") / (col("mass") * target_degree) > null_scale)
        .where("gains")
        .select("a", "b")
    )


def _apply_moves(
    df: DataFrame, join_key: str, moves: DataFrame, target_col: str
) -> DataFrame:
    joined = df.join(moves.toDF(join_key, "_new"), join_key, "left")
    return joined.withColumn(target_col, coalesce("_new", target_col)).drop("_new")


def _sum_arc_weights(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _find_best_moves(
    arcs: DataFrame, members: DataFrame, null_scale: float, upward: bool
) -> DataFrame:
    """Return the best new community (``home``) for each node whose move increases modularity.

    Within a sweep, nodes move only to higher community ids (``upward``) or only to lower ones,
    which prevents two nodes from swapping communities.
    """
    degrees = members.groupBy("home").agg(F.sum("mass").alias("home_mass"))
    node_stats = skew_join(members, degrees, "home").selectExpr(
        "node AS a", "mass", "home AS own", "home_mass - mass AS own_mass"
    )
    weights = (
        arcs.where("a != b")
        .join(members.selectExpr("node AS b", "home"), "b")
        .groupBy("a", "home")
        .agg(F.sum("weight").alias("tie"))
    )
    internal_weight = F.sum(expr("if(home = own, tie, 0)")).over(
        Window.partitionBy("a")
    )
    gain = (
        col("tie")
        - internal_weight
        - null_scale * expr("mass * (home_mass - own_mass)")
    )
    candidates = (
        skew_join(weights, degrees, "home")
        .join(node_stats, "a")
        .withColumn("gain", gain)
    )
    valid_moves = candidates.where(f"gain > 0 AND home {'>' if upward else '<'} own")
    return max_row_per_key(valid_moves, ["a"], ["gain", "home"]).select("a", "home")


def detect_communities(
    nodes: DataFrame, edges: DataFrame, resolution: float = 1.0, sweeps: int = 4
) -> DataFrame:
    """Assign each ``node`` to a ``community``, identified by its minimum node id.

    ``edges`` has ``source``, ``target`` and a positive ``weight``, and is treated as undirected. A
    higher ``resolution`` gives smaller communities. ``sweeps`` is the number of node-level
    refinement passes.
    """
    directed = edges.selectExpr(
        "source AS a", "target AS b", "double(weight) AS weight"
    )
    symmetric = directed.union(directed.select("b", "a", "weight"))
    node_arcs, metrics = materialize_with_metrics(
        _sum_arc_weights(symmetric), total=F.sum("weight")
    )
    null_scale = resolution / (metrics["total"] or 1)

    arcs, merge_history = node_arcs.select("*"), []
    while True:
        merges, merge_count = materialize_with_count(_merges(arcs, null_scale))
        if not merge_count:
            break
        merge_history.append(merges)
        previous_arcs = arcs
        arcs = materialize(
            _sum_arc_weights(
                _apply_moves(_apply_moves(arcs, "a", merges, "a"), "b", merges, "b")
            )
        )
        release(previous_arcs)
    members = nodes.join(
        _weighted_degrees(node_arcs).toDF("node", "mass"), "node", "left"
    )
    members = members.withColumn("home", col("node"))
    for merges in merge_history:
        members = _apply_moves(members, "home", merges, "home")
    members = materialize(members)
    release(arcs, *merge_history)

    for sweep in range(sweeps):
        previous = members
        moves = _find_best_moves(node_arcs, members, null_scale, upward=sweep % 2 == 0)
        members = materialize(_apply_moves(members, "node", moves, "home"))
        release(previous)
    community_ids = members.groupBy("home").agg(F.min("node").alias("community"))
    return skew_join(members, community_ids, "home").select("node", "community")
