"""Exact grid-based DBSCAN on the sphere that avoids pairwise comparisons in dense regions.

Duplicate points are aggregated into weighted locations, which are assigned to grid cells small
enough that any two locations in a cell are neighbours. All points in a dense cell are then core
points without any distance check, and clusters are connected components of cells.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from waylake.functions.geo import PLACE, centroid, distance_km
from waylake.operators.components import with_component
from waylake.operators.proximity import radius_join, with_cell
from waylake.operators.skew import skew_join, salt_hot_keys
from waylake.scratch import materialize, materialize_with_count
from waylake.settings import BUCKET_ROWS

_LOCATION_COLUMNS = ["realm", "lat", "lon"]
_OTHER_POINT = ("other_lat", "other_lon")


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "realm" else f"other_{name}" for name in df.columns)
    )


def _join_within_radius(
    large: DataFrame, small: DataFrame, radius_km: float
) -> DataFrame:
    """Radius join within each ``realm``, prefixing the columns of ``small`` with ``other_``."""
    return radius_join(
        large, PLACE, _with_other_prefix(small), _OTHER_POINT, radius_km, ["realm"]
    )


def density_clusters(points: DataFrame, radius_km: float, min_points: int) -> DataFrame:
    """Label each point ``id`` with a ``kind`` (core, border or noise) and a ``cluster``.

    ``points`` has a unique ``id``, finite ``lat`` and ``lon``, and a string grouping key ``realm``;
    only points with the same key can be neighbours. A core point has at least ``min_points`` points
    within ``radius_km``, including itself. A cluster's id is its minimum core point id, and a
    border point is assigned to the adjacent cluster with the lowest id.
    """
    locations = points.groupBy(*_LOCATION_COLUMNS).agg(
        count("*").alias("weight"), F.min("id").alias("first_id")
    )
    locations = with_cell(locations, PLACE, 0.999 * radius_km / math.sqrt(2))
    locations = materialize(
        locations.withColumn("cell", concat_ws(" ", "cell", "realm"))
    )
    if min_points <= 1:
        labels = _label_core(locations, radius_km)
    else:
        labels = _label_core_and_border(locations, radius_km, min_points)
    labelled = points.join(labels, _LOCATION_COLUMNS, "left")
    return labelled.select("id", "kind", "cluster").fillna("noise", ["kind"])


def _label_core_and_border(
    locations: DataFrame, radius_km: float, min_points: int
) -> DataFrame:
    is_sparse = col("sum(weight)") < min_points
    sparse_cells = locations.groupBy("cell").sum("weight").where(is_sparse)
    # Each location is near a bounded number of sparse cells, so the pair count grows linearly.
    sparse_locations = skew_join(locations, sparse_cells, "cell").select(
        *_LOCATION_COLUMNS
    )
    pairs = materialize(
        _join_within_radius(
            locations.select(*_LOCATION_COLUMNS, "weight"), sparse_locations, radius_km
        )
    )
    non_core = (
        pairs.groupBy("realm", *_OTHER_POINT)
        .sum("weight")
        .where(is_sparse)
        .select("realm", *_OTHER_POINT)
    )

    core = materialize(
        locations.join(
            non_core.toDF(*_LOCATION_COLUMNS), _LOCATION_COLUMNS, "left_anti"
        )
    )
    core = materialize(_label_core(core, radius_km))
    border = (
        pairs.join(non_core, non_core.columns, "left_semi")
        .join(core, _LOCATION_COLUMNS)
        .groupBy(*non_core.columns)
        .agg(F.min("cluster"), lit("border"))
    )
    return core.unionByName(border.toDF(*_LOCATION_COLUMNS, "cluster", "kind"))


def _summarise_cells(core: DataFrame) -> DataFrame:
    """Compute each cell's centroid, location count, minimum id and extreme points (``scouts``)."""
    lat_lon = struct("lat", "lon")
    lon_lat = struct("lon", "lat")
    extremes = (
        F.min(lat_lon),
        F.max(lat_lon),
        min_by(lat_lon, lon_lat),
        max_by(lat_lon, lon_lat),
    )
    lat, lon = centroid(PLACE)
    return core.groupBy("realm", "cell").agg(
        array_distinct(array(*extremes)).alias("scouts"),
        count("*").alias("spots"),
        F.min("first_id").alias("first_id"),
        lat.alias("lat"),
        lon.alias("lon"),
    )


def _label_core(core: DataFrame, radius_km: float) -> DataFrame:
    """Label core locations with their cluster id.

    Joining to each cell's extreme points finds nearly all links between cells at linear cost. The
    few cell pairs that remain in different components but might be linked are then checked exactly.
    """
    cells = materialize(_summarise_cells(core))
    pairs = _join_within_radius(
        core, cells.select("realm", "cell", inline("scouts")), radius_km
    )
    links = pairs.where("cell != other_cell").select("cell", "other_cell").distinct()
    cells = with_component(cells, "cell", links, "part")

    interior_links = _find_interior_links(
        core, cells.where("spots > size(scouts)"), radius_km
    )
    if interior_links is not None:
        cells = with_component(cells, "part", interior_links, "whole").withColumn(
            "part", col("whole")
        )
    cluster_ids = cells.groupBy("part").agg(F.min("first_id").alias("cluster"))
    cell_labels = skew_join(cells, cluster_ids, "part").select("cell", "cluster")
    return core.join(cell_labels, "cell").select(
        *_LOCATION_COLUMNS, "cluster", lit("core").alias("kind")
    )


def _find_interior_links(
    core: DataFrame, cells: DataFrame, radius_km: float
) -> DataFrame | None:
    """Return component pairs linked only by interior points, or ``None`` if none are possible."""
    centres = cells.select("realm", "cell", "part", *PLACE)
    cell_pairs, pair_count = materialize_with_count(
        _join_within_radius(centres, centres, 3 * radius_km)
        .where("part != other_part")
        .withColumnsRenamed({"lat": "centre_lat", "lon": "centre_lon"})
        .drop("realm", "distance_km")
    )
    if not pair_count:
        return None
    # A location can link to a cell only if it is within the radius of that cell's bounding circle.
    members = core.join(cell_pairs, "cell")
    bounding_circles = members.groupBy(col("cell").alias("other_cell")).agg(
        F.max(distance_km(PLACE, ("centre_lat", "centre_lon"))).alias("circle_km")
    )
    candidates = materialize(
        skew_join(members, bounding_circles, "other_cell")
        .where(
            distance_km(PLACE, _OTHER_POINT)
            <= col("circle_km") + radius_km * (1 + 1e-6)
        )
        .select("cell", "other_cell", "part", *PLACE)
    )
    salted = salt_hot_keys(
        candidates.where("cell < other_cell"),
        candidates.where("cell > other_cell").toDF(
            "other_cell", "cell", "other_part", *_OTHER_POINT
        ),
        ["cell", "other_cell"],
        BUCKET_ROWS.get(core.sparkSession),
    )
    return (
        salted.join()
        .where(distance_km(PLACE, _OTHER_POINT) <= radius_km)
        .select("part", "other_part")
        .distinct()
    )
