"""Explicit schemas for the lake's inputs and layers. Schema inference is never used."""

from collections.abc import Iterable


def build_string_schema(names: Iterable[str]) -> str:
    """Return the DDL of a schema whose columns are all nullable strings."""
    return ", ".join(f"{name} string" for name in names)


# Position event field names, as sent by the trackers.
EVENT_FIELDS = (
    "vehicle_id",
    "model",
    "latitude",
    "longitude",
    "data_timestamp",
    "progress",
)

# The staging column that holds "name, province" of a position's nearest locality.
LABEL_COLUMN = "localidad_actual"

LANDING_COLUMNS = ("key", *EVENT_FIELDS)
STAGING_COLUMNS = ("trip_id", *EVENT_FIELDS, LABEL_COLUMN)

# Fields of a GeoNames dump record, in file order.
PLACE_FIELDS = (
    "geonameid",
    "name",
    "asciiname",
    "alternatenames",
    "lat",
    "lon",
    "feature_class",
    "feature_code",
    "country_code",
    "cc2",
    "admin1_code",
    "admin2_code",
    "admin3_code",
    "admin4_code",
    "population",
    "elevation",
    "dem",
    "timezone",
    "modification_date",
)

# Sort keys for messages by arrival on the topic, and for fixes within a trip.
ARRIVAL_ORDER = ("broker_time", "topic_partition", "msg_offset")
TRACK_ORDER = ("progress_pct", "event_time")

# Key and value columns of a fix. Deduplication keeps the report whose values sort first.
FIX_KEY = ("trip_id", *TRACK_ORDER)
FIX_VALUES = ("latitude", "longitude", "vehicle_id", "model")
FIX_COLUMNS = (*FIX_KEY, "vehicle_id", "model", "latitude", "longitude")

FIX_SCHEMA = (
    "trip_id string, progress_pct int, event_time timestamp_ntz, vehicle_id string, "
    "model string, latitude double, longitude double"
)
GAZETTEER_SCHEMA = "line_no bigint, name string, province string, comunidad string, lat double, lon double"
MESSAGE_SCHEMA = "key binary, value binary, topic_partition int, msg_offset bigint, broker_time timestamp_ntz"
NUMBERED_LINE_SCHEMA = "line_no bigint, line string"

INPUT_TABLES = {
    "position_messages": MESSAGE_SCHEMA,
    "landing_positions": build_string_schema(LANDING_COLUMNS),
    "trips": (
        "trip_id string, vehicle_id string, route_id string, dest_name string, start_lat double, "
        "start_lon double, end_lat double, end_lon double, requested_at timestamp_ntz"
    ),
    "vehicles": "vehicle_id string, model string, busy boolean",
    "route_documents": "route_id string, body string",
    "place_lines": NUMBERED_LINE_SCHEMA,
    "place_archives": "archive_id bigint, fetched_at timestamp_ntz, content binary",
    "province_lines": NUMBERED_LINE_SCHEMA,
    "region_codes": "admin1_code string, comunidad string",
}
