"""Test that models return the expected rows on every dataset and beat baselines on held-out trips.

The edge-case tables are random, so they have no signal to learn, and they contain too few trips
for the model quality checks to apply.
"""

import itertools
import math
import os
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit

from tests.comparing import assert_same_rows, checks_jobs
from waylake.plans.ingest.validation import load_fixes
from waylake.plans.models import anomalies, demand, queries, trip_outcomes
from waylake.plans.models.next_locality import predict_next_localities
from waylake.plans.places.geocoder import Geocoder
from waylake.plans.roads.routes import get_usable_routes
from waylake.plans.trips.tracks import Tracks, compute_trip_extents
from waylake.sources.inputs import Inputs

CUTOFF = datetime(2025, 5, 19)
FORECAST_START = datetime(2025, 5, 26)


def index_by_trip(rows) -> dict:
    return {row.trip_id: row for row in rows}


@checks_jobs("demand_forecast")
def test_forecast_beats_seasonal_naive_and_mean_baselines(result, sql):
    provinces = {row[:2]: row.province for row in sql.rows("nearest_locality")}
    hour, counts = timedelta(hours=1), Counter()
    for trip in index_by_trip(sql.rows("trips")).values():
        if (start := (trip.start_lat, trip.start_lon)) in provinces:
            counts[provinces[start], (trip.requested_at - FORECAST_START) // hour] += 1
    history = Counter(
        province for province, offset in counts.elements() if -504 <= offset < 0
    )
    grid = list(itertools.product(history, range(168)))
    assert_same_rows(
        [row[:3] for row in result],
        [(p, FORECAST_START + n * hour, counts[p, n]) for p, n in grid],
    )
    assert all(0 <= row.forecast < math.inf for row in result)
    if history.total() >= 300:
        error = math.hypot(*(row.forecast - row.actual for row in result))
        assert error <= 0.9 * math.hypot(
            *(counts[p, n - 168] - counts[p, n] for p, n in grid)
        )
        assert error <= math.hypot(*(history[p] / 504 - counts[p, n] for p, n in grid))


def test_injected_anomalies_rank_high_with_expected_top_feature(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    normal_trips = (
        queries.trip_anomaly_scores(spark, sample_dir)
        .where("off_route_share = 0")
        .orderBy("score")
    )
    gap_trip, off_route_trip, stuck_clock_trip = (
        row.trip_id for row in normal_trips.take(3)
    )
    anomaly_exprs = {
        "event_time": f"""CASE WHEN trip_id = '{gap_trip}' AND progress_pct > 20
                               THEN event_time + INTERVAL 3 HOURS
                               WHEN trip_id = '{stuck_clock_trip}' THEN TIMESTAMP_NTZ '2025-05-05'
                               ELSE event_time END""",
        "latitude": f"latitude + if(trip_id = '{off_route_trip}', 0.5, 0)",
    }
    fixes = load_fixes(inputs).withColumns(
        {name: expr(sql) for name, sql in anomaly_exprs.items()}
    )
    tracks = Tracks.of(fixes.dropDuplicates(["trip_id", "progress_pct", "event_time"]))
    features = anomalies.extract_trip_features(
        tracks, inputs["trips"], get_usable_routes(inputs["route_documents"])
    )
    ranked = anomalies.compute_anomaly_scores(features).orderBy(desc("score")).collect()
    top_decile = {row.trip_id: row.main_trait for row in ranked[: len(ranked) // 10]}
    assert [
        top_decile.get(trip) for trip in (gap_trip, off_route_trip, stuck_clock_trip)
    ] == [
        "longest_silence_s",
        "off_route_share",
        "implausible_share",
    ]


@pytest.mark.parametrize(
    "predict", [trip_outcomes.predict_durations, trip_outcomes.predict_unfinished]
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(spark, sample_dir, predict):
    inputs = Inputs(spark, sample_dir)
    routes = get_usable_routes(inputs["route_documents"])
    bookings = trip_outcomes.build_booking_facts(
        inputs["trips"], inputs["vehicles"], routes
    )
    extents = compute_trip_extents(load_fixes(inputs))
    masked_extents = extents.join(
        bookings.select("trip_id", "requested_at"), "trip_id"
    ).withColumn(
        "arrived_at",
        expr(f"if(requested_at < TIMESTAMP_NTZ '{CUTOFF}', arrived_at, NULL)"),
    )
    full, masked = (
        predict(bookings, df, CUTOFF).drop("unfinished").collect()
        for df in (extents, masked_extents)
    )
    assert_same_rows(full, masked)


def test_anomaly_score_is_stable_when_length_band_gains_one_trip(spark):
    def compute_outlier_score(band_size: int) -> float:
        overrides = {
            "moving_kmh": expr(
                f"if(id < {band_size}, 30, 100) + if(id = 0, 25, id % 3)"
            )
        }
        features = spark.range(500).withColumns(
            {
                **{
                    name: overrides.get(name, lit(0)).cast("double")
                    for name in anomalies.FEATURE_MIN_SCALES
                },
                "trip_id": col("id"),
                "length_km": expr(f"if(id < {band_size}, 2D, 200D)"),
            }
        )
        return (
            anomalies.compute_anomaly_scores(features)
            .where("trip_id = 0")
            .first()
            .score
        )

    assert compute_outlier_score(49) == pytest.approx(
        compute_outlier_score(50), abs=0.05
    )


def test_future_fixes_do_not_leak_into_in_progress_trip_predictions(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    routes = get_usable_routes(inputs["route_documents"])
    geocoder = Geocoder.from_inputs(inputs)
    bookings = trip_outcomes.build_booking_facts(
        inputs["trips"], inputs["vehicles"], routes
    )
    full_tracks = Tracks.from_inputs(inputs).stored()
    # Drop the second half of post-cutoff trips whose event times increase with progress.
    mask_flags = (
        full_tracks.steps()
        .groupBy("trip_id")
        .agg(
            expr(
                f"min(event_time) >= TIMESTAMP_NTZ '{CUTOFF}' AND min(duration_s) > 0 AS hide"
            )
        )
    )
    masked_fixes = full_tracks.fixes.join(mask_flags, "trip_id").where(
        "hide IS NOT true OR progress_pct < 50"
    )
    variants = full_tracks, Tracks.of(masked_fixes.drop("hide")).stored()

    times = (
        trip_outcomes.predict_remaining_times(t, bookings, CUTOFF).collect()
        for t in variants
    )
    full, masked = (
        {row[:3]: row.predicted_remaining_s for row in rows} for rows in times
    )
    assert 0 < len(masked) < len(full)
    assert masked == pytest.approx({key: full[key] for key in masked})
    localities = (
        predict_next_localities(tracks, geocoder, CUTOFF).collect()
        for tracks in variants
    )
    full, masked = (
        {row[:2]: row.predicted_next for row in rows} for rows in localities
    )
    assert 0 < len(masked) < len(full) and masked.items() <= full.items()


def test_future_requests_do_not_leak_into_forecast(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    trips = inputs["trips"]
    geocoder = Geocoder.from_inputs(inputs)
    full, masked = (
        demand.forecast_week(df, geocoder, FORECAST_START).drop("actual").collect()
        for df in (
            trips,
            trips.where(f"requested_at < TIMESTAMP_NTZ '{FORECAST_START}'"),
        )
    )
    assert_same_rows(full, masked)
