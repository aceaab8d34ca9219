"""Test reports at and just past their thresholds against hand-computed results."""

import json
from datetime import datetime, timedelta

import pytest

from tests.awkward_inputs import write_input_tables
from tests.comparing import assert_same_rows
from waylake.catalog import all_queries
from waylake.schemas import EVENT_FIELDS

EIGHT_AM = datetime(2025, 5, 5, 8)


def at(seconds: float) -> datetime:
    return EIGHT_AM + timedelta(seconds=seconds)


def report(
    trip_id: str, seconds: int, percent: int = 10, vehicle: str = "van"
) -> tuple:
    return trip_id, vehicle, "Van", "40.0", "-3.0", str(at(seconds)), f"{percent}%"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables: list[tuple]) -> list:
        return (
            all_queries()[name](spark, write_input_tables(tmp_path, tables))
            .select(*columns)
            .collect()
        )

    return run_query


def test_adjacent_trips_are_concurrent_but_not_double_booked(run):
    intervals = {
        "a": (0, 100),
        "b": (100, 3600),
        "c": (3599, 3700),
        "instant": (3650, 3650),
    }
    rows = [
        report(trip_id, seconds)
        for trip_id, interval in intervals.items()
        for seconds in interval
    ]
    assert_same_rows(
        run(
            "vehicle_double_booking",
            "trip_id",
            "clashes",
            "first_clash",
            landing_positions=rows,
        ),
        [("b", 1, "c"), ("c", 2, "b"), ("instant", 1, "c")],
    )
    assert_same_rows(
        run("fleet_hourly_concurrency", "*", landing_positions=rows),
        [(at(0), 3, 1, 2, at(100)), (at(3600), 1, 3, 2, at(3600))],
    )


def test_session_splits_only_when_gap_exceeds_1800_seconds(run):
    rows = [report("a", 0), report("b", 1800), report("b", 1800), report("b", 3601)]
    assert_same_rows(
        run("stream_vehicle_sessions", "*", landing_positions=rows),
        [("van", at(0), at(1800), 3, 2), ("van", at(3601), at(3601), 1, 1)],
    )


def test_silence_alert_fires_only_when_gap_exceeds_600_seconds(run):
    arrivals = [
        ("a", 0, 10),
        ("a", 600, 20),
        ("a", 1200.000001, 100),
        ("open", 1399, 5),
    ]
    arrivals += [("just heard", 1400, 5), ("", 2000, 5)]
    messages = [
        (
            trip_id.encode(),
            json.dumps(dict(zip(EVENT_FIELDS, event))).encode(),
            0,
            offset,
            at(seconds),
        )
        for offset, (trip_id, seconds, percent) in enumerate(arrivals)
        for event in [report(trip_id, 0, percent)[1:]]
    ]
    assert_same_rows(
        run("stream_silence_alerts", "*", position_messages=messages),
        [
            ("a", at(600), "van", 20, at(1200.000001)),
            ("open", at(1399), "van", 5, None),
        ],
    )


def test_register_audit_distinguishes_null_model_from_wrong_model(run):
    vehicles = [("blank", None, True), ("other", "Truck", True), ("van", " VAN", True)]
    rows = [report("trip", 0, vehicle=vehicle) for vehicle, _, _ in vehicles]
    actual = run(
        "vehicle_register_audit", "*", landing_positions=rows, vehicles=vehicles
    )
    assert_same_rows(
        [(row.vehicle_id, row.verdict) for row in actual],
        [("blank", "model_unregistered"), ("other", "wrong_model"), ("van", "ok")],
    )
