"""Parse and validate JSON responses from the routing service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    from_json,
    get,
    isnotnull,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from waylake.functions.geo import haversine_sql, km_sql
from waylake.functions.text import finite_or_null
from waylake.operators.frames import with_pushdown_barrier

_VERTICES_TYPE = "array<array<double>>"
_DOCUMENT_SCHEMA = (
    f"routes array<struct<geometry: struct<coordinates: {_VERTICES_TYPE}>, duration: double>>,"
    " _misfit string"
)

# SQL expression for the pairs of consecutive vertices in a route.
VERTEX_PAIRS = """CAST(
    arrays_zip(slice(vertices, 1, abs(size(vertices) - 1)), slice(vertices, 2, size(vertices)))
    AS array<struct<start: array<double>, end: array<double>>>)"""


def _parse_first_route(documents: DataFrame) -> DataFrame:
    """Add ``route``, with the first route's ``vertices`` and ``duration``; null if unparseable.

    A document that does not match the schema may still have a valid first route, e.g. when only
    the second route is malformed. These rare documents are reparsed as VARIANT.
    """
    typed = from_json(
        "body", _DOCUMENT_SCHEMA, {"columnNameOfCorruptRecord": "_misfit"}
    )
    is_corrupt = isnotnull("typed._misfit")
    untyped = when(is_corrupt & col("body").rlike(r"\A\s*\{"), try_parse_json("body"))

    def extract_field(path: str) -> Column:
        return to_json(try_variant_get("untyped", f"$.routes[0].{path}", "variant"))

    def build_route(vertices: Column, duration: Column) -> Column:
        return struct(
            vertices.alias("vertices"), finite_or_null(duration).alias("duration")
        )

    first_route = get("typed.routes", 0)
    typed_route = build_route(
        first_route["geometry"]["coordinates"], first_route["duration"]
    )
    fallback_route = build_route(
        from_json(extract_field("geometry.coordinates"), _VERTICES_TYPE),
        extract_field("duration").try_cast("double"),
    )
    matches_schema = isnotnull("typed") & ~is_corrupt
    route = when(matches_schema, typed_route).when(isnotnull("untyped"), fallback_route)
    parsed = with_pushdown_barrier(documents, typed=typed).withColumn(
        "untyped", untyped
    )
    return with_pushdown_barrier(parsed, route=route)


def parse_routes(documents: DataFrame) -> DataFrame:
    """Return each document's ``status``, plus ``vertices`` and ``planned_seconds`` if usable.

    A document is usable if its first route has a non-empty list of finite [lon, lat] pairs.
    The other statuses are ``unreadable`` (not a JSON object) and ``no_geometry``.
    """
    is_usable = expr("""size(route.vertices) > 0 AND forall(route.vertices,
               v -> size(v) = 2 AND abs(v[0]) + abs(v[1]) < double('inf'))""")
    return with_pushdown_barrier(
        _parse_first_route(documents), is_usable=is_usable
    ).selectExpr(
        "route_id",
        "if(is_usable, 'usable', if(route IS NULL, 'unreadable', 'no_geometry')) AS status",
        "if(is_usable, route.vertices, NULL) AS vertices",
        "if(is_usable, route.duration, NULL) AS planned_seconds",
    )


def get_usable_routes(documents: DataFrame) -> DataFrame:
    """Return ``route_id``, ``vertices`` and ``planned_seconds`` for each usable route."""
    return parse_routes(documents).where("status = 'usable'").drop("status")


def length_km() -> Column:
    """Return the great-circle length of the ``vertices`` polyline in kilometres."""
    start = ("get(p.start, 1)", "get(p.start, 0)")
    end = ("get(p.end, 1)", "get(p.end, 0)")
    segment_km = km_sql(haversine_sql(start, end))
    return expr(f"aggregate({VERTEX_PAIRS}, 0D, (total, p) -> total + {segment_km})")


def profile_routes(documents: DataFrame) -> DataFrame:
    """Return route status and, if usable, vertex count, length, planned time and bounding box."""
    bbox_cols = (
        expr(f"array_{bound}(transform(vertices, v -> v[{index}])) AS {bound}_{axis}")
        for axis, index in (("lat", 1), ("lon", 0))
        for bound in ("min", "max")
    )
    return parse_routes(documents).select(
        "route_id",
        "status",
        array_size("vertices").cast("long").alias("vertices"),
        length_km().alias("length_km"),
        "planned_seconds",
        *bbox_cols,
    )
