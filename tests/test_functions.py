"""Test the column functions on edge-case and malformed values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.brute_force import km
from waylake.functions import clock, geo, text


def evaluate(spark, column_fn, cases: dict, data_type: str = "string") -> dict:
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    return dict(df.select("value", column_fn("value")).collect())


def test_to_number_accepts_only_finite_decimals(spark):
    cases = {
        " 1.5\t": 1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "8.85E-4": 0.000885,
        "\x0b-2\n": -2.0,
    }
    cases |= dict.fromkeys(
        [
            "NaN",
            "inf",
            "1e999",
            "1.5d",
            "0x1p3",
            "1_0",
            "1,5",
            "",
            ".",
            "١",
            "\xa01",
            None,
        ]
    )
    assert evaluate(spark, text.to_number, cases) == cases


def test_to_percent_accepts_up_to_three_digits_and_at_most_100(spark):
    cases = {"0%": 0, "007%": 7, "100%": 100} | dict.fromkeys(
        ["101%", "0007%", "45", "4.5%", " 5%", "5%\n", "%"]
    )
    assert evaluate(spark, text.to_percent, cases) == cases


def test_strip_space_trims_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {"\xa0 a  b \r": "a  b", " \t": "", "x": "x"}
    assert evaluate(spark, text.strip_space, cases) == cases


def test_fold_name_normalises_case_accents_and_whitespace(spark):
    cases = {" RÍO\t\tSeco ": "rio seco", "Río": "rio", "Ñ\xa0": "n\xa0", None: None}
    assert evaluate(spark, text.fold_name, cases) == cases


def test_parse_time_requires_valid_date_and_exact_format(spark):
    cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "0001-01-01 00:00:00": datetime.min,
    }
    cases |= dict.fromkeys(
        ["2025-02-29 00:00:00", "0000-01-01 00:00:00", "2025-5-5 1:00:00", "2025-05-05"]
    )
    assert evaluate(spark, clock.parse_time, cases) == cases


def test_time_arithmetic_ignores_session_time_zone(session_with):
    spark = session_with({"spark.sql.session.timeZone": "Europe/Madrid"})
    before_dst, in_dst_gap = (
        clock.timestamp_literal(datetime(2025, 3, 30, hour, 40, 0, 500 * hour))
        for hour in (1, 2)
    )
    actual_df = spark.range(1).select(
        clock.seconds_between(before_dst, in_dst_gap),
        clock.millis_between(in_dst_gap, before_dst),
        clock.floor_time(in_dst_gap, 900),
        clock.format_time(in_dst_gap),
        clock.week_start(in_dst_gap),
    )
    expected = (
        3600,
        -3_600_001,
        datetime(2025, 3, 30, 2, 30),
        "2025-03-30 02:40:00",
        date(2025, 3, 24),
    )
    assert tuple(actual_df.first()) == expected


def test_floor_time_rounds_down_fractional_seconds_before_epoch(spark):
    timestamp = clock.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 999999))
    assert spark.range(1).select(clock.floor_time(timestamp, clock.DAY)).first()[
        0
    ] == datetime(1969, 12, 31)


@pytest.mark.parametrize(
    ("a", "b", "distance", "bearing"),
    [
        ((0, 0), (0, 1), 111.195, 90),
        ((0, -179.5), (0, 179.5), 111.195, 270),
        ((10, 5), (-10, 5), 2223.899, 180),
        ((40, -3), (40, -3), 0, None),
    ],
)
def test_distance_and_bearing(spark, a, b, distance, bearing):
    a, b = ((f"{lat}D", f"{lon}D") for lat, lon in (a, b))
    row = spark.range(1).select(geo.distance_km(a, b), geo.bearing_deg(a, b)).first()
    assert tuple(row) == pytest.approx((distance, bearing), abs=1e-3)


def test_antipodal_distance_is_half_earth_circumference(spark):
    points = spark.range(9000).selectExpr("id / 100 AS lat")
    distance = geo.distance_km(("lat", "10D"), ("(-lat)", "190D"))
    assert tuple(points.agg(F.min(distance), F.max(distance)).first()) == pytest.approx(
        [6371 * math.pi] * 2
    )


def test_normalising_out_of_range_coordinates_preserves_location(spark):
    points = [
        (lat, lon)
        for lat in (-270.0, -95.0, -90.0, 40.0, 90.0, 131.5, 400.0)
        for lon in (-541.0, 3.0, 180.0)
    ]
    for lat, lon, *normalised in (
        spark.createDataFrame(points, geo.PLACE)
        .select("*", *geo.normalise_coordinates(geo.PLACE))
        .collect()
    ):
        assert abs(normalised[0]) <= 90 and abs(normalised[1]) <= 180
        assert km(lat, lon, *normalised) < 1e-3
