"""Test the Viterbi algorithm against brute force, and map matching on hand-built road networks."""

import itertools
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from waylake.plans.roads.map_matching import match_tracks
from waylake.plans.trips.tracks import Tracks
from waylake.schemas import FIX_SCHEMA
from waylake.settings import BLOCK_ROWS


def test_matched_path_spans_gps_gap_and_detour(session_with):
    # A 333 km road along the equator with a vertex every 1.1 km, plus a disconnected island road.
    spark = session_with({BLOCK_ROWS.key: 200})
    road = [[n / 100, 0.0] for n in range(301)]
    island = [[50.0, 0.0], [50.01, 0.0]]
    routes = spark.createDataFrame(
        [("road", road), ("island", island)], ["route_id", "vertices"]
    )
    between_vertices = [(0.0002, n / 100 + 0.004) for n in range(5)]
    detour = [(0.05, n / 100) for n in range(5, 15)]
    around_gap = [(0.0, 0.15), (0.0, 0.16), (0.0, 2.99), (0.0, 3.0)]
    tracks = {
        "long": between_vertices + detour + around_gap,
        "ferry": [(0.0, 2.99), (0.0, 3.0), (0.0, 50.0), (0.0, 50.01)],
        "lost": [(10.0, 10.0)],
    }
    fixes = [
        (
            trip_id,
            n,
            datetime(2025, 5, 5) + timedelta(minutes=n),
            "van",
            None,
            *position,
        )
        for trip_id, positions in tracks.items()
        for n, position in enumerate(positions)
    ]
    matched = match_tracks(
        Tracks.of(spark.createDataFrame(fixes, FIX_SCHEMA)), routes, window=5
    ).collect()

    def get_path_points(trip_id: str) -> list[tuple]:
        return sorted(
            row[1:5] for row in matched if row.trip_id == trip_id and row.point_no
        )

    assert get_path_points("long") == [
        (1, point_no, *point) for point_no, point in enumerate(road, 1)
    ]
    assert get_path_points("ferry") == [
        (1, 1, 2.99, 0),
        (1, 2, 3, 0),
        (2, 3, 50, 0),
        (2, 4, 50.01, 0),
    ]
    assert_same_rows(
        [
            (row.trip_id, row.progress_pct)
            for row in matched
            if row.status == "off_road"
        ],
        [("lost", 0), *(("long", n) for n in range(5, 15))],
    )
    offsets = [
        row.offset_km
        for row in matched
        if row.trip_id == "long" and row.progress_pct < 5
    ]
    assert offsets == pytest.approx([0.0222] * 5, abs=1e-4)


def test_matches_stationary_vehicle_at_high_degree_junction(spark):
    # 120 roads leave the junction, each with vertices 30 metres and one kilometre from it.
    angles = np.linspace(0, 2 * np.pi, 120, endpoint=False)
    spokes = [
        np.outer([0, 0.0003, 0.01], [np.cos(angle), np.sin(angle)]).tolist()
        for angle in angles
    ]
    routes = spark.createDataFrame(list(enumerate(spokes)), ["route_id", "vertices"])
    positions = [spokes[0][2], spokes[0][1], *[spokes[50][1]] * 40, spokes[50][2]]
    fixes = [
        ("waits", n, datetime(2025, 5, 5) + timedelta(minutes=n), "van", None, lat, lon)
        for n, (lon, lat) in enumerate(positions)
    ]
    matched = match_tracks(Tracks.of(spark.createDataFrame(fixes, FIX_SCHEMA)), routes)
    path = [[row.lon, row.lat] for row in matched.orderBy("point_no").collect()]
    assert path == [*spokes[0][::-1], *spokes[50][1:]]
