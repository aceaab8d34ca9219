"""Test that approximate jobs stay within their documented error bounds."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, checks_jobs


@checks_jobs("approx_speed_quantiles")
def test_speed_quantile_rank_error_is_within_one_percent(result, sql):
    model_by_vehicle = {v.vehicle_id: v.model for v in sql.rows("vehicles")}
    speeds_by_group = defaultdict(list)
    for leg in sql.rows("trip_legs"):
        if leg.plausible:
            speeds_by_group[
                model_by_vehicle.get(leg.vehicle_id), leg.ended_at.hour
            ].append(leg.speed_kmh)
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, len(speeds)) for key, speeds in speeds_by_group.items()],
    )
    for row, percentile in itertools.product(result, (50, 85, 95)):
        speeds = sorted(speeds_by_group[row[:2]])
        lower_bound = speeds[max(1, (percentile - 1) * row.legs // 100) - 1]
        upper_bound = speeds[
            min(row.legs - 1, math.ceil((percentile + 1) * row.legs / 100))
        ]
        assert lower_bound - 1e-6 <= row[f"p{percentile}_kmh"] <= upper_bound + 1e-6


@checks_jobs("approx_busiest_cells")
def test_busiest_cells_include_heavy_hitters_and_exclude_infrequent_cells(result, sql):
    rows = sql.rows("valid_landing_rows")
    counts = Counter(
        (math.floor(row.latitude * 100), math.floor(row.longitude * 100))
        for row in rows
    )
    assert {cell for cell, count in counts.items() if count >= 0.001 * len(rows)} <= {
        row[:2] for row in result
    }
    for row in result:
        assert row.total_reports == len(rows)
        assert (
            abs(row.report_estimate - counts[row[:2]])
            <= 0.0005 * len(rows)
            <= counts[row[:2]]
        )


@checks_jobs("depot_placement")
def test_depot_cost_is_within_ten_percent_of_best_kmeans_run(result, sql):
    km_per_degree = np.array([111.195, 85.18])
    starts = np.array(
        list(
            {t.trip_id: (t.start_lat, t.start_lon) for t in sql.rows("trips")}.values()
        ),
        float,
    )
    points = (
        np.array(
            [start for start in starts if (abs(start) <= (90, 180)).all()]
        ).reshape(-1, 2)
        * km_per_degree
    )
    assert len(result) == min(12, len(np.unique(points, axis=0)))
    if result:
        depots = sorted(result, key=lambda depot: (depot.lat, depot.lon))
        squared_distances = (
            (
                points[:, None]
                - np.array([depot[1:3] for depot in depots]) * km_per_degree
            )
            ** 2
        ).sum(axis=2)
        for i, depot in enumerate(depots):
            assigned_costs = squared_distances[squared_distances.argmin(axis=1) == i, i]
            assert (depot.depot_no, depot.trip_count) == (i + 1, len(assigned_costs))
            assert depot.squared_km == pytest.approx(assigned_costs.sum(), abs=1e-6)
        best_cost = min(brute_force.kmeans_cost(points, 12, seed) for seed in range(10))
        assert sum(depot.squared_km for depot in depots) <= 1.1 * best_cost
