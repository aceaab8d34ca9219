"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is roughly logarithmic in the component size, regardless of its diameter. It uses only
min aggregations and joins, so no task has to hold a node's full adjacency list.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from waylake.operators.skew import skew_join
from waylake.scratch import materialize, materialize_with_metrics, release


def local_connected_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum id in each node's component, for an in-memory graph with 0-based ids."""
    root = np.arange(num_nodes)
    while np.ptp(edge_roots := root[edges], axis=1).any():
        np.minimum.at(root, edge_roots.max(axis=1), edge_roots.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each batch of edges with star graphs of the same connectivity (map-side combine)."""
    for edges in batches:
        codes, nodes = pd.factorize(edges.to_numpy().ravel(), sort=True)
        root = local_connected_components(codes.reshape(-1, 2), len(nodes))
        is_leaf = root != np.arange(len(nodes))
        yield pd.DataFrame({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``component``, identified by its minimum node id.

    ``edges`` has two non-null string or integer columns. The result omits each component's minimum
    node, so left join to it and coalesce with the node id, as ``with_component`` does.
    """
    edges = edges.toDF("high", "low")
    links = checkpoint = materialize(edges.mapInPandas(_combine, edges.schema))
    while True:
        parents = links.groupBy("high").agg(F.min("low").alias("parent"))
        links = skew_join(links.distinct(), parents, "high")
        links, metrics = materialize_with_metrics(
            skew_join(links, parents.toDF("low", "above"), "low", "left"),
            unsettled=expr("count_if(low != parent OR above IS NOT NULL)"),
        )
        release(checkpoint)
        checkpoint = links
        if not metrics["unsettled"]:
            return links.selectExpr("high AS node", "low AS component")
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        large_star = links.selectExpr("high", "coalesce(above, low) AS low")
        # Small-star: connect each node and its smaller neighbours to their minimum.
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("least"))
        links = skew_join(large_star, min_neighbours, "high").selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, out_col: str
) -> DataFrame:
    """Add the component id of ``node_col`` as ``out_col``. Isolated nodes get their own id."""
    components = connected_components(edges).toDF(node_col, out_col)
    return df.join(components, node_col, "left").withColumn(
        out_col, coalesce(out_col, node_col)
    )
