"""Test graph and similarity operators against pure Python references, using many small blocks."""

import itertools
import math
import random
from collections import Counter

import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from waylake.operators.communities import detect_communities
from waylake.operators.components import with_component
from waylake.operators.edit_distance import edit_distance_join
from waylake.operators.pagerank import pagerank
from waylake.operators.set_similarity import find_similar_sets
from waylake.settings import BLOCK_ROWS

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


def test_connected_components_of_long_chain_and_large_star(session_with):
    spark = session_with({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(1)
    chain = rng.sample(range(600), 600)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(700, 1000)),
        (650, 651),
        (651, 650),
    ]
    rng.shuffle(edges)
    actual_df = with_component(
        spark.range(1000), "id", spark.createDataFrame(edges), "component"
    )
    assert dict(actual_df.collect()) == brute_force.components(range(1000), edges)


def test_pagerank_converges_with_cycle_and_dangling_nodes(spark):
    rng = random.Random(3)
    weights = Counter((rng.randrange(30), rng.randrange(40)) for _ in range(120))
    weights.update([(0, 42), (42, 43), (43, 44), (44, 42)])
    edges = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()], EDGE_SCHEMA
    )
    actual_df = pagerank(spark.range(45).toDF("node"), edges)
    expected = brute_force.pagerank(list(range(45)), weights, 0.85)
    assert dict(actual_df.collect()) == pytest.approx(expected, abs=1e-9)


def test_communities_are_independent_of_partitioning(spark, session_with):
    rng = random.Random(7)
    weights = Counter(
        (a := rng.randrange(60), (a + rng.randrange(1, 6)) % 60) for _ in range(300)
    )
    edges = [(*edge, weight) for edge, weight in weights.items()]
    small_block_session = session_with(
        {"spark.sql.shuffle.partitions": 3, BLOCK_ROWS.key: 10}
    )
    default_labels, small_block_labels = (
        dict(
            detect_communities(
                s.range(60).toDF("node"), s.createDataFrame(rows, EDGE_SCHEMA)
            ).collect()
        )
        for s, rows in ((spark, edges), (small_block_session, edges[::-1]))
    )
    assert default_labels == small_block_labels
    greedy_modularity = brute_force.modularity(
        weights, brute_force.greedy_communities(weights)
    )
    assert brute_force.modularity(weights, default_labels) >= 0.98 * greedy_modularity


def test_recovers_planted_communities(spark):
    edges = [
        (8 * group + a, 8 * group + b, 3)
        for group in range(6)
        for a, b in itertools.combinations(range(8), 2)
    ]
    edges += [(8 * group, (8 * group + 9) % 48, 1) for group in range(6)]
    actual_df = detect_communities(
        spark.range(49).toDF("node"), spark.createDataFrame(edges, EDGE_SCHEMA)
    )
    assert dict(actual_df.collect()) == {node: node // 8 * 8 for node in range(49)}


def test_edit_distance_join_matches_brute_force(spark):
    rng = random.Random(4)
    left, right = (
        {"".join(rng.choices("abñ😀", k=rng.randrange(9))) for _ in range(250)}
        for _ in range(2)
    )
    input_dfs = (
        spark.createDataFrame([(t,) for t in texts], [name])
        for texts, name in ((left, "a"), (right, "b"))
    )
    expected = [
        (a, b, distance)
        for a in left
        for b in right
        if (distance := brute_force.edits(a, b)) <= 2
    ]
    assert_same_rows(edit_distance_join(*input_dfs, max_edits=2).collect(), expected)


def test_find_similar_sets_returns_match_iff_one_exists(spark):
    rng = random.Random(5)
    sets = [
        set(range(start := rng.randrange(3000), start + rng.randrange(30, 60)))
        for _ in range(400)
    ]
    sets += [set(range(50))] * 200 + [{-1, -2, -3, -4}, {-1, -2, -3, -4, -5}, {-9}]
    members = spark.createDataFrame(
        [(n, item) for n, items in enumerate(sets) for item in items], ["id", "item"]
    )
    actual = find_similar_sets(members, 0.8).collect()
    assert len(actual) == len(sets)
    for set_id, _, match_id, similarity in actual:
        scores = [
            (n, len(sets[set_id] & other) / len(sets[set_id] | other))
            for n, other in enumerate(sets)
        ]
        assert (match_id, similarity) in (
            [(n, s) for n, s in scores if s >= 0.8 and n != set_id] or [(None, None)]
        )
