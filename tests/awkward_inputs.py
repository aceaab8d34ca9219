"""Generate small input tables with many ties, hot keys and malformed records.

All data is synthetic, including the deliberately corrupted text and archives.
"""

import io
import json
import math
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from waylake.schemas import EVENT_FIELDS, INPUT_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# A town, the antimeridian and the North Pole.
AREAS = [(40.0, -3.0)] * 6 + [(-16.5, 179.99), (89.97, 20.0)]
VEHICLES = ["hot"] * 5 + ["007", "7", "a/b=c", "A/B=C", " padded ", "x%2Fy"]

# Madrid's DST gap and overlap, dates near the datetime range limits, and ordinary days.
DAYS = [
    datetime(2025, 3, 30, 2),
    datetime(2024, 10, 27, 2),
    datetime(1, 1, 9),
    datetime(9999, 12, 20),
]
DAYS += [
    datetime(1969, 12, 31, 23),
    *(datetime(2025, 5, day, 7) for day in (9, 12, 12, 18, 20, 20, 26)),
]
DAYS += [datetime(2025, 5, 19, 23, 30)] * 3


def write_input_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table, empty unless ``tables`` has rows for it."""
    for name, ddl in INPUT_TABLES.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def format_place_line(
    place_id,
    name,
    lat,
    lon,
    feature="P.PPL",
    region="01",
    province="A",
    modified_on="2020-01-01",
) -> str:
    fields = [
        place_id,
        name,
        "",
        "",
        lat,
        lon,
        *feature.split("."),
        "ES",
        "",
        region,
        province,
    ]
    return "\t".join(map(str, [*fields, "", "", "0", "", "", "CET", modified_on]))


def zip_text(text: str | bytes, member: str = "ES.txt") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(member, text)
    return buffer.getvalue()


def _random_nearby_point(
    rng: random.Random, centre: tuple, degrees: float, eastward: float = 0
) -> tuple[float, float]:
    """Return a random point near ``centre``.

    Offsets are in degrees of arc, so they span the same distance near the pole.
    """
    lat = centre[0] + rng.uniform(-degrees, degrees)
    lon = centre[1] + (eastward + rng.uniform(-degrees, degrees)) / math.cos(
        math.radians(centre[0])
    )
    return round(90 - abs(90 - lat), 6), round((lon + 180) % 360 - 180, 6)


def _generate_routes(rng: random.Random) -> dict[str, list[list[float]]]:
    """Generate routes by slicing a few random-walk roads, some of which branch off others."""
    roads = []
    for area in AREAS:
        origin = (
            rng.choice(roads[-1])[::-1]
            if roads and len(roads) < 4
            else _random_nearby_point(rng, area, 0.01)
        )
        points = [tuple(origin)]
        while len(points) < 420:
            points.append(
                _random_nearby_point(rng, points[-1], 0.0006, eastward=0.0003)
            )
        roads.append([[lon, lat] for lat, lon in points])
    routes = {
        f"r{n}": roads[n % 8][rng.randrange(60) : rng.randrange(150, 420)]
        for n in range(24)
    }
    routes |= {
        "back": roads[0][::-1],
        "loop": roads[1][:50] + roads[1][49::-1],
        "r401": roads[2][:401],
    }
    return routes | {"dot": [[-3.5, 41.0]], "short": roads[3][:4], "five": roads[3][:5]}


def _route_documents(routes: dict) -> list[tuple]:
    def to_json(coordinates, duration=900.5, *extra_routes) -> str:
        return json.dumps(
            {
                "routes": [
                    {"geometry": {"coordinates": coordinates}, "duration": duration},
                    *extra_routes,
                ]
            }
        )

    segment = [[1, 2], [1.5, 2.5e0]]
    edge_cases = [
        None,
        "",
        "null",
        "[]",
        "<html>",
        "{}",
        '{"routes": []}',
        '{"routes": 5}',
        '{"routes": [null]}',
    ]
    edge_cases += [
        to_json(segment)[:-3],
        f"[{to_json(segment)}]",
        '{"routes": [{"geometry": "abc", "duration": 3}]}',
    ]
    edge_cases += [
        to_json([]),
        to_json([[1, 2], None]),
        to_json([[1, 2], [3]]),
        to_json([[1, 2, 3]]),
        to_json([[1, None]]),
    ]
    edge_cases += [
        to_json([[1, "2"]]),
        to_json([[1, "NaN"]]),
        to_json([[True, 2]]),
        to_json([[[1], [2]]]),
        to_json([1, 2]),
    ]
    edge_cases += [
        to_json(segment, value) for value in ("12", "NaN", None, True, [3], 0, -4, 60)
    ]
    edge_cases += [
        to_json(segment, 7, {"geometry": "abc"}),
        to_json(segment, 7, 5),
        f"\n {to_json(segment)} \n".replace(",", ",\n"),
    ]
    return [(name, to_json(route)) for name, route in routes.items()] + [
        (f"odd{n}", payload) for n, payload in enumerate(edge_cases)
    ]


def _generate_trip_reports(
    rng: random.Random,
    trip_id: str,
    vehicle_id: str,
    route: list,
    event_time: datetime,
    n_reports: int,
) -> list:
    rows = []
    progress = 0.0
    model = rng.choice(["Brío", " BRÍO ", "Van", None])
    is_clock_frozen = rng.random() < 0.15
    interval_seconds = rng.choice([10, 10, 30, 60])
    for _ in range(n_reports):
        lon, lat = route[round(progress * (len(route) - 1))]
        lat, lon = _random_nearby_point(
            rng, (lat, lon), rng.choices([0, 0.0001, 0.003, 0.5], [5, 20, 1, 0.5])[0]
        )
        timestamp = event_time.isoformat(sep=" ")
        rows.append(
            (
                trip_id,
                vehicle_id,
                model,
                str(lat),
                str(lon),
                timestamp,
                f"{int(progress * 100)}%",
            )
        )
        if rng.random() < 0.1:
            rows.append(
                (
                    trip_id,
                    rng.choice(VEHICLES),
                    rng.choice([model, None]),
                    *rows[-1][3:],
                )
            )
        is_moving = rng.random() < 0.75
        progress = min(1.0, progress + is_moving * rng.uniform(0, 3.2 / n_reports))
        gap_seconds = (
            rng.choice([interval_seconds] * 12 + [0, -20, 1800])
            if is_moving
            else rng.choice([60, 300, 600])
        )
        event_time += timedelta(seconds=0 if is_clock_frozen else gap_seconds)
    return rows


def _malformed_rows(row: tuple) -> list[tuple]:
    numbers = [
        "NaN",
        "-Infinity",
        "40,1",
        "40.1d",
        "0x1p3",
        " 40.5\t",
        "+.5",
        "4e1",
        "1e999",
        "131.5",
        "-0.0",
    ]
    timestamps = [
        "2025-02-29 10:00:00",
        "0000-01-01 00:00:00",
        "2025-05-05 24:00:00",
        "2025-05-05 23:59:60",
    ]
    timestamps += [
        "2025-05-05T10:00:00",
        "2025-05-05 10:00:00\n",
        "2024-02-29 10:00:00",
    ]
    percentages = ["45", "45.5%", "101%", "007%", "0100%", "5%\n", "٥%"]
    values_by_column = [
        [],
        [],
        [],
        numbers,
        [*numbers, "180", "-180", "541"],
        timestamps,
        percentages,
    ]
    rows = [
        (*row[:i], value, *row[i + 1 :])
        for i, edge_cases in enumerate(values_by_column)
        for value in [None, "", *edge_cases]
    ]
    return [*rows, (None,) * 7, (row[0], *[None] * 6), (*row[:3], "0", "0.0", *row[5:])]


def _generate_messages(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    def encode(row: tuple) -> tuple:
        event = dict(zip(EVENT_FIELDS, row[1:]))
        return row[0] if row[0] is None else row[0].encode(), json.dumps(event).encode()

    edge_cases = [
        None,
        b"",
        b" ",
        b"null",
        b"[{}]",
        b"hello",
        b"{}",
        b'{"model": "x',
        b'{"model": "\xff"}',
    ]
    edge_cases += [
        b'{"latitude": 40.10, "longitude": 0.0004, "model": {"a": [1, true]},'
        b' "progress": 45, "x": null}'
    ]
    edge_cases += [
        b'{"Latitude": 1, "vehicle_id": "", "model": false, "latitude": 12345678.5, "\\u00f1": []}'
    ]
    records = [*map(encode, rows), *((b"t1", value) for value in edge_cases)]
    records = [
        record
        for _, record in sorted(
            (i + rng.expovariate(0.1), r) for i, r in enumerate(records)
        )
    ]
    timestamp = datetime(2025, 3, 30, 1)
    offsets = [2**33, 5, 0]
    messages = []
    for key, value in records:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [2, 70])
        timestamp += timedelta(
            microseconds=rng.choice([0, 0, 0, 1, 999, 10**6, 600 * 10**6])
        )
        messages.append((key, value, partition, offsets[partition], timestamp))
    return messages


def _generate_place_lines(rng: random.Random, first_id: int, count: int) -> list[str]:
    names = [
        "Alba",
        "alba",
        " ÁLBA ",
        "Álba",
        "Albas",
        "Río  Seco",
        "Rio Seco",
        "Ob",
        "NA",
        '"Q',
        "",
    ]
    feature_codes = ["P.PPL"] * 6 + [
        "P.PPLA",
        "P.PPLC",
        "P.PPLX",
        "S.AIRP",
        "S.RSTN",
        "p.ppl",
    ]
    return [
        format_place_line(
            rng.choice([first_id + n] * 6 + [rng.randrange(30), ""]),
            rng.choice([*names, *[f"Town {first_id + n}"] * 8]),
            *_random_nearby_point(rng, rng.choice(AREAS), rng.choice([0.02, 0.1, 0.1])),
            rng.choice(feature_codes),
            rng.choice(["01", "01", "02", "1", ""]),
            rng.choice(["A", "B", "C", "D", "a", ""]),
            rng.choice(["2020-01-01", "2021-01-01", ""]),
        )
        for n in range(count)
    ]


def write_edge_case_inputs(output_dir: Path, seed: int = 7) -> str:
    """Write the edge-case input tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    routes = _generate_routes(rng)
    name_variants = [
        "Alba",
        "ALBAA",
        "  rio\tseco ",
        "Rio Sceo",
        "O",
        "́",
        "",
        None,
        "Town 1x",
        "x" * 3000,
    ]
    trips, landing_rows = [], []
    for n in range(150):
        trip_id = rng.choice("tTñ😀") + str(n)
        vehicle_id = rng.choice(VEHICLES)
        route_id = rng.choice(list(routes))
        start_time = rng.choice(DAYS) + timedelta(
            minutes=rng.choice([0, 0, 0, 30, 60, 90, 240])
        )
        (start_lon, start_lat), (end_lon, end_lat) = (
            routes[route_id][0],
            routes[route_id][-1],
        )
        endpoints = [
            rng.choice([v] * 20 + [None, math.nan, 250.0])
            for v in (start_lat, start_lon, end_lat, end_lon)
        ]
        foreign_keys = rng.choice([vehicle_id] * 8 + [None, "ghost"]), rng.choice(
            [route_id] * 8 + [None, "odd3"]
        )
        requested_at = start_time - timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        trips += [
            (
                trip_id,
                *foreign_keys,
                rng.choice(name_variants),
                *endpoints,
                requested_at,
            )
        ] * rng.choice([1] * 6 + [0, 2])
        landing_rows += _generate_trip_reports(
            rng,
            trip_id,
            vehicle_id,
            routes[route_id],
            start_time,
            rng.choice([0, 1, 2, 20, 30]) if n else 700,
        )
    landing_rows += [landing_rows[5]] * 200 + _malformed_rows(landing_rows[-1])
    messages = _generate_messages(
        rng,
        landing_rows[::2] + landing_rows[700:1100] + _malformed_rows(landing_rows[0]),
    )
    rng.shuffle(landing_rows)

    place_lines = _generate_place_lines(rng, 0, 160)
    place_lines += [
        *place_lines[:9],
        *[place_lines[1]] * 30,
        "",
        "short\tline",
        format_place_line(900, "Far", 140.01, 177.0),
    ]
    place_lines += [
        format_place_line(901, "Nowhere", lat, "1")
        for lat in ("NaN", "inf", "40,1", "", " 41.5 ")
    ]
    place_lines += [format_place_line(902, "Alone", 41.001, -3.5, "P.PPLA2")]
    archives = [
        zip_text(
            "\r\n\r\n".join(_generate_place_lines(rng, 100 + 20 * n, 40))
            + "\n" * (n % 2)
        )
        for n in range(5)
    ]
    archives += [
        archives[0],
        None,
        archives[1][:200],
        zip_text("x", "FR.txt"),
        zip_text(""),
        b"PK",
    ]
    archives += [
        zip_text("a\tb\rc d" + "\tz" * 30),
        zip_text(b"1\t\xff"),
        archives[2].replace(b"CET", b"EET"),
    ]
    province_lines = [
        "ES.A\tOld",
        "ES.A\t Alpha \tx",
        "ES.B\t",
        "ES.C",
        "ES.01.C\tGamma",
        "es.D\tNo",
        "",
        "FR.D\tNo",
    ]
    tables = {
        "position_messages": messages,
        "landing_positions": landing_rows,
        "trips": trips,
        "vehicles": [
            ("hot", "Van", True),
            ("007", None, False),
            ("a/b=c", "Brío", False),
            ("idle", "Van", False),
        ],
        "route_documents": _route_documents(routes),
        "place_lines": list(enumerate(place_lines, start=1))[::-1],
        "place_archives": [
            (n, DAYS[n % 2], content) for n, content in enumerate(archives)
        ],
        "province_lines": list(enumerate(province_lines)),
        "region_codes": [("01", "North"), ("02", "South")],
    }
    return write_input_tables(output_dir, tables)
