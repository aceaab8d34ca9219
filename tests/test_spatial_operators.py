"""Test spatial operators against brute force at the poles, the antimeridian and in dense areas."""

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import distance_matrix_km
from tests.comparing import assert_same_rows
from waylake.functions.geo import PLACE, POSITION
from waylake.operators.density import density_clusters
from waylake.operators.kmeans import kmeans
from waylake.operators.nearest import NearestIndex
from waylake.settings import BLOCK_ROWS, BROADCAST_BYTES

TARGETS = "id bigint, lat double, lon double"
SEEKERS = "seeker bigint, latitude double, longitude double"


def generate_points(seed: int, count: int) -> list[tuple[float, float]]:
    """Sample equally from the globe, each pole, the antimeridian, a city and out-of-range values."""
    rng = np.random.default_rng(seed)
    bboxes = [
        (-90, 90, -180, 180),
        (89.8, 90, -180, 180),
        (-90, -89.8, -180, 180),
        (9.8, 10.2, 179.8, 180.2),
    ]
    bboxes += [(40, 40.02, -3.02, -3), (90, 400, -700, 700)]
    samples = (
        rng.uniform((s, w), (n, e), (count // len(bboxes), 2)) for s, n, w, e in bboxes
    )
    return [
        (90.0, 0.0),
        (0.0, 180.0),
        *map(tuple, np.concatenate(list(samples)).tolist()),
    ]


def create_points_df(spark, points: list, schema: str):
    return spark.createDataFrame(
        [(point_id, *point) for point_id, point in enumerate(points)], schema
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {BLOCK_ROWS.key: 1000, BROADCAST_BYTES.key: 0}],
    ids=["one_block", "many_blocks"],
)
def test_three_nearest_neighbours_match_brute_force(session_with, limits):
    spark = session_with(limits)
    targets = generate_points(1, 900)
    query_points = generate_points(2, 3000)
    targets += targets[:50] + [targets[700]] * 400
    index = NearestIndex.build(
        create_points_df(spark, targets, TARGETS), ["id"], count=3
    )
    actual = index.ranked(
        create_points_df(spark, query_points, SEEKERS), POSITION, "target"
    ).select("seeker", "nearness", "target.id")
    nearest = np.argsort(distance_matrix_km(query_points, targets), kind="stable")[
        :, :3
    ]
    assert_same_rows(
        actual.collect(),
        [(q, rank + 1, int(t)) for (q, rank), t in np.ndenumerate(nearest)],
    )


def test_index_too_large_to_broadcast_shuffles_query_points_once(session_with, capsys):
    spark = session_with(
        {BROADCAST_BYTES.key: 50_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    targets = generate_points(11, 900)
    query_points = generate_points(12, 600)
    index = NearestIndex.build(create_points_df(spark, targets, TARGETS), ["id"])
    actual = index.nearest(
        create_points_df(spark, query_points, SEEKERS), POSITION, "target"
    )
    actual.explain()
    plan = capsys.readouterr().out
    assert len(index.levels) > 3
    assert (plan.count("SortMergeJoin"), plan.count("Exchange hashpartitioning")) == (
        1,
        2,
    )
    nearest = distance_matrix_km(query_points, targets).argmin(axis=1).tolist()
    assert_same_rows(actual.select("seeker", "target.id").collect(), enumerate(nearest))


def test_approximate_index_has_fewer_candidates_and_stays_within_tolerance(spark):
    targets = generate_points(13, 3000)
    query_points = generate_points(14, 3000)
    exact_index, approx_index = (
        NearestIndex.build(
            create_points_df(spark, targets, TARGETS), ["id"], slack_km=km
        )
        for km in (0, 0.5)
    )
    p95_size_expr = "percentile(size(candidates), 0.95)"
    sizes = [
        index.cells.selectExpr(p95_size_expr).first()[0]
        for index in (exact_index, approx_index)
    ]
    assert sizes[1] <= sizes[0] / 2
    actual = approx_index.nearest(
        create_points_df(spark, query_points, SEEKERS), POSITION, "target", "km"
    )
    distances = distance_matrix_km(query_points, targets)
    for query_id, target_id, km in actual.select("seeker", "target.id", "km").collect():
        assert km == pytest.approx(distances[query_id, target_id], abs=1e-6)
        assert km <= distances[query_id].min() + 0.5


def test_index_stays_small_with_many_equivalent_coordinates(spark):
    targets = [(90.0, float(lon)) for lon in range(100)] + [
        (40.0, 360.0 * revolution) for revolution in range(50)
    ]
    index = NearestIndex.build(create_points_df(spark, targets, TARGETS), ["id"])
    actual = index.nearest(
        create_points_df(spark, [(80.0, 5.0), (30.0, 5.0)], SEEKERS), POSITION, "target"
    )
    assert index.cells.count() < 5000
    assert dict(actual.select("seeker", "target.lat").collect()) == {0: 90, 1: 40}


def test_lookup_preserves_rows_with_empty_index_or_invalid_coordinates(spark):
    query_df = create_points_df(
        spark,
        [(1.0, 2.0), (None, 2.0), (np.nan, 2.0), (1.0, np.inf), (1e308, -1e308)],
        SEEKERS,
    )
    for targets, matched_ids in (([], set()), ([(5.0, 5.0)], {0, 4})):
        rows = (
            NearestIndex.build(create_points_df(spark, targets, TARGETS), ["id"])
            .nearest(query_df, POSITION, "target")
            .collect()
        )
        assert (
            len(rows) == 5 and {row.seeker for row in rows if row.target} == matched_ids
        )


def test_density_clusters_match_reference_dbscan(spark):
    # Gaps between rings are close to the DBSCAN radius, so at most a few points connect them.
    rng = np.random.default_rng(8)
    ring = 0.0002 * np.exp(2j * np.pi * np.arange(60) / 60)
    centres = np.cumsum(
        rng.uniform(0.002185, 0.002205, 25) * np.exp(1j * rng.uniform(0.5, 1, 25))
    )
    complex_points = np.append(
        centres[:, None] + ring,
        0.5 + rng.uniform(0, 0.03, 250) + 1j * rng.uniform(0, 0.03, 250),
    )
    points = (
        [(z.imag, z.real + 179.98) for z in complex_points.tolist()]
        + [(5.0, 5.0)] * 3
        + [(6.0, 6.0)] * 2
    )

    actual = density_clusters(
        create_points_df(spark, points, TARGETS).selectExpr("*", "'' AS realm"), 0.2, 3
    ).collect()
    expected = brute_force.dbscan(list(range(len(points))), points, 0.2, 3)
    assert {point_type for point_type, _ in expected.values()} == {
        "core",
        "border",
        "noise",
    }
    assert_same_rows(
        actual, [(point_id, *label) for point_id, label in expected.items()]
    )


def test_kmeans_handles_skewed_clusters_with_outliers(spark):
    rng = np.random.default_rng(10)
    true_centres = rng.uniform(0, 900, (30, 2))[rng.zipf(1.5, 9000) % 30]
    points = np.concatenate(
        [true_centres + rng.normal(0, 8, (9000, 2)), rng.uniform(-5000, 5000, (4, 2))]
    )
    centroids = kmeans(
        spark.createDataFrame(points.tolist(), "y double, x double"), 12
    ).collect()
    assert len(centroids) == 12 and sum(
        centroid.points for centroid in centroids
    ) == len(points)
    assert sum(centroid.squared for centroid in centroids) <= 1.05 * min(
        brute_force.kmeans_cost(points, 12, seed) for seed in range(5)
    )


def test_kmeans_returns_one_centroid_per_distinct_point_when_fewer_than_k(spark):
    points = spark.createDataFrame(
        [(1.0, 2.0)] * 3 + [(0.0, 9.0)], "y double, x double"
    )
    assert_same_rows(
        kmeans(points, 12).collect(), [(1, 0.0, 9.0, 1, 0.0), (2, 1.0, 2.0, 3, 0.0)]
    )
