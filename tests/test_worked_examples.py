"""Test the core rules on small, hand-checkable examples. The malformed input is synthetic."""

import json

import pytest

from tests.awkward_inputs import format_place_line
from tests.comparing import assert_same_rows
from waylake.plans.ingest.messages import parse_messages
from waylake.plans.ingest.repair import repair_quarantined_rows
from waylake.plans.ingest.validation import get_rejected_rows
from waylake.plans.places.gazetteer import (
    GazetteerRules,
    publish_gazetteer,
    build_region_table,
)
from waylake.plans.places.geocoder import Geocoder
from waylake.schemas import (
    GAZETTEER_SCHEMA,
    INPUT_TABLES,
    LABEL_COLUMN,
    NUMBERED_LINE_SCHEMA,
)


def create_numbered_lines_df(spark, *lines: str):
    return spark.createDataFrame(list(enumerate(lines, start=1)), NUMBERED_LINE_SCHEMA)


def straight_routes(spark, *sizes: int):
    documents = (
        {
            "routes": [
                {"geometry": {"coordinates": [[n / 1000, 40] for n in range(size)]}}
            ]
        }
        for size in sizes
    )
    return spark.createDataFrame(
        list(zip(map(str, sizes), map(json.dumps, documents))),
        INPUT_TABLES["route_documents"],
    )


def test_each_message_parses_to_one_row_of_strings(spark):
    payloads = [
        b'{"vehicle_id": "", "latitude": 40.10, "longitude": 4e-4, "progress": 45, "extra": 1}'
    ]
    payloads += [b'{"model": "cut sho', b'{"model": "\xff"}', b"[{}]", b"", None]
    parsed = parse_messages(
        spark.createDataFrame(
            [(b"trip", p) for p in payloads], "key binary, value binary"
        )
    )
    assert_same_rows(
        parsed.collect(),
        [("trip", None, None, "40.1", "4.0E-4", None, "45")]
        + [("trip", *[None] * 6)] * 5,
    )


def test_gazetteer_filters_places_and_looks_up_names_by_exact_key(spark):
    places = create_numbered_lines_df(
        spark,
        format_place_line(1, "NA", " 40.5", "-3", region="13", province="M"),
        format_place_line(2, '"Open', "41", "-4", "P.PPLA3", region="1", province="B"),
        format_place_line(3, "District", "42", "-5", "P.PPLX"),
        format_place_line(4, "Area", "42", "-5", "A.PPL"),
        format_place_line(5, "Nowhere", "inf", "-5"),
    )
    codes = create_numbered_lines_df(
        spark, "ES.B\tOld", "ES.B\t New \tx", "ES.B", "FR.M\tAbroad", "ES.13.M\tLong"
    )
    short_key_rules = GazetteerRules(codes, build_region_table(spark))
    assert_same_rows(
        short_key_rules.build(places).collect(),
        [
            (1, "NA", "Desconocida", "Madrid", 40.5, -3.0),
            (2, '"Open', "New", "Desconocida", 41.0, -4.0),
        ],
    )
    assert tuple(short_key_rules.load_counts(places).first()) == (2, 5, 3, 2, 1, 1)
    long_key_rules = GazetteerRules(
        codes, build_region_table(spark), province_key=("admin1_code", "admin2_code")
    )
    assert dict(
        long_key_rules.build(places).select("line_no", "province").collect()
    ) == {
        1: "Long",
        2: "Desconocida",
    }


def test_labelling_has_no_distance_limit_and_breaks_ties_by_line_number(spark):
    towns = [
        (2, "Alpha", "P", "C", 40.0, -3.0),
        (1, "Zeta", "P", "C", 40.0, -3.0),
        (3, None, "Q", "C", 40.0, -1.0),
    ]
    cases = {("40", "-2"): "Zeta, P", ("-50", " 100 "): ", Q", ("140", "179"): ", Q"}
    cases |= {
        (raw_lat, "1"): "Desconocido" for raw_lat in (None, "abc", "NaN", "inf", "1.5d")
    }
    positions = spark.createDataFrame(list(cases), "latitude string, longitude string")

    def get_labels(gazetteer: list) -> dict:
        labelled = Geocoder.of(
            spark.createDataFrame(gazetteer, GAZETTEER_SCHEMA)
        ).label_text(positions)
        return {row[:2]: row[LABEL_COLUMN] for row in labelled.collect()}

    assert get_labels(towns) == cases
    assert get_labels([]) == dict.fromkeys(cases, "Desconocido")


def test_gazetteer_without_line_numbers_breaks_ties_by_name(spark, tmp_path):
    towns = [(0, name, "P", "C", 40.0, -3.0) for name in ("Zeta", "Alpha")]
    gazetteer = publish_gazetteer(
        spark.createDataFrame(towns, GAZETTEER_SCHEMA).drop("line_no"), str(tmp_path)
    )
    position = spark.sql("SELECT 1D AS latitude, 2D AS longitude")
    assert Geocoder.of(gazetteer).locate(position, town="name").first().town == "Alpha"


def test_only_unambiguous_format_errors_are_repaired(spark):
    time = "2025-05-05 08:00:00"
    repairable = [
        ("40,5", "-3.5d", time, "45%"),
        ("40.5", "-3.5", "2025-05-05T08:00:00Z", "45.9%"),
    ]
    repairable += [("40.5", "-3.5", time, "45")]
    skipped = [
        ("1,234,5", "1", time, "5%"),
        ("140,5", "1", time, "5%"),
        ("1", "1", time, "0.45"),
    ]
    skipped += [("1", "1", "2025-05-05T08:00:00+02:00", "5%"), ("1", "1", time, "5%")]
    rows = [("trip", "van", None, *fields) for fields in repairable + skipped]
    landing = spark.createDataFrame(rows, INPUT_TABLES["landing_positions"])
    repaired_row = ("trip", "van", None, "40.5", "-3.5", time, "45%")
    expected = [
        (*repaired_row, reason)
        for reason in ("bad_coordinate", "bad_time", "bad_progress")
    ]
    assert_same_rows(
        repair_quarantined_rows(get_rejected_rows(landing)).collect(), expected
    )


def test_geocoder_accepts_any_coordinate_columns_and_preserves_other_columns(spark):
    towns = [(1, "North", "A", "R", 41.0, -3.0), (2, "South", "B", "R", 39.0, -3.0)]
    geocoder = Geocoder.of(spark.createDataFrame(towns, GAZETTEER_SCHEMA))
    raw_lats = [
        "41",
        " 3.9e1\t",
        "40,1",
        "NaN",
        "-Infinity",
        "1e999",
        "40.1d",
        "",
        None,
    ]
    columns = [
        "gps.lat",
        "odd `lon`",
        "_x",
        "gps.id",
        "_lat",
        "_candidates",
        "_locality",
        "cell",
    ]
    rows = [(raw_lat, "-3", *range(6)) for raw_lat in raw_lats]
    geocoded = geocoder.locate(
        spark.createDataFrame(rows, columns), tuple(columns[:2]), at="label"
    )
    labels = ["North, A", "South, B", *["Desconocido"] * 7]
    assert geocoded.columns == [*columns, "at"]
    assert_same_rows(
        geocoded.collect(), [(*row, label) for row, label in zip(rows, labels)]
    )

    typed_df = spark.sql(
        "SELECT struct(41 AS lat) AS gps, -3.0BD AS lon, array(1) AS list"
    )
    output_cols = {"town": "name", "km": "distance_km"}
    assert geocoder.locate(typed_df, ("gps.lat", "lon"), **output_cols).first()[
        -2:
    ] == ("North", 0)
    assert geocoder.locate(typed_df, ("list", "lon"), **output_cols).first()[-2:] == (
        "Desconocido",
        None,
    )
