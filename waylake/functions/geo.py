"""Geospatial functions for distances, bearings and map tiles.

A point is a (latitude, longitude) pair of column names or simple SQL expressions, in degrees. The
formulas are built as SQL strings, which take one JVM call instead of one per operator.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

Point = tuple[str, str]

EARTH_RADIUS_KM = 6371.0

# Length of one degree of latitude in the planar approximation used for short distances.
KM_PER_DEGREE = 111.195

# Coordinate columns of positions, places and trip requests.
POSITION = ("latitude", "longitude")
PLACE = ("lat", "lon")
START = ("start_lat", "start_lon")
END = ("end_lat", "end_lon")


def position_of(struct_col: str) -> Point:
    """Return the coordinate field paths of a position struct column."""
    return f"{struct_col}.latitude", f"{struct_col}.longitude"


def haversine_sql(a: Point, b: Point) -> str:
    """Build SQL for the haversine of the angle between two points, monotonic in their distance."""
    (lat_a, lon_a), (lat_b, lon_b) = a, b
    lat_term = f"pow(sin(radians({lat_a} - {lat_b}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon_a} - {lon_b}) / 2), 2)"
    return f"({lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term})"


def km_sql(haversine: str) -> str:
    """Build SQL to convert a haversine to km, tolerating rounding errors just outside [0, 1]."""
    return f"(nanvl(asin(sqrt(abs({haversine}))), pi() / 2) * {2 * EARTH_RADIUS_KM}D)"


def distance_km(a: Point, b: Point) -> Column:
    """Return the great-circle distance between finite points, or null if a coordinate is null."""
    return expr(km_sql(haversine_sql(a, b)))


def bearing_deg(a: Point, b: Point) -> Column:
    """Return the initial bearing from ``a`` to ``b``, clockwise from north, or null if equal."""
    (lat_a, lon_a), (lat_b, lon_b) = a, b
    lat_a_rad = f"radians({lat_a})"
    lat_b_rad = f"radians({lat_b})"
    dlon_rad = f"radians({lon_b} - {lon_a})"
    east = f"sin({dlon_rad}) * cos({lat_b_rad})"
    north = f"cos({lat_a_rad}) * sin({lat_b_rad}) - sin({lat_a_rad}) * cos({lat_b_rad}) * cos({dlon_rad})"
    points_differ = f"{lat_a} != {lat_b} OR {lon_a} != {lon_b}"
    return expr(
        f"if({points_differ}, (degrees(atan2({east}, {north})) + 360) % 360, NULL)"
    )


def has_valid_coordinates(point: Point) -> Column:
    """Return whether latitude is in [-90, 90] and longitude in [-180, 180]. NaN is invalid."""
    return expr(f"abs({point[0]}) <= 90 AND abs({point[1]}) <= 180")


def normalise_coordinates(point: Point) -> tuple[Column, Column]:
    """Wrap coordinates to the equivalent in-range point, including latitudes past a pole."""
    lat, lon = point
    pole_offset = f"pmod({lat} + 90, 360) - 180"
    return (
        expr(f"90 - abs({pole_offset})"),
        expr(f"pmod({lon} + if({pole_offset} > 0, 0, 180), 360) - 180"),
    )


def centroid(point: Point) -> tuple[Column, Column]:
    """Aggregate points to their spherical centroid. Works across the antimeridian."""
    lat, lon = (f"radians({degrees})" for degrees in point)
    x = f"sum(cos({lat}) * cos({lon}))"
    y = f"sum(cos({lat}) * sin({lon}))"
    z = f"sum(sin({lat}))"
    return expr(f"degrees(atan2({z}, hypot({x}, {y})))"), expr(
        f"degrees(atan2({y}, {x}))"
    )


def web_tile(point: Point, zoom: int) -> tuple[Column, Column]:
    """Return the Web Mercator tile x and y for a point within 85 degrees of the equator."""
    tiles_per_axis = 2**zoom
    lat_rad = f"radians({point[0]})"
    x = f"least(floor(({point[1]} + 180) / 360 * {tiles_per_axis}), {tiles_per_axis - 1})"
    y = f"floor((1 - ln(tan({lat_rad}) + 1 / cos({lat_rad})) / pi()) / 2 * {tiles_per_axis})"
    return expr(f"int({x})"), expr(f"int({y})")


def z_order(x: str, y: str, bits: int) -> Column:
    """Interleave the low bits of ``x`` and ``y`` into a locality-preserving Z-order sort key."""
    bit_pairs = (
        f"shiftleft(bigint({x}) & {1 << bit}, {bit}) | "
        f"shiftleft(bigint({y}) & {1 << bit}, {bit + 1})"
        for bit in range(bits)
    )
    return expr(" | ".join(bit_pairs))
