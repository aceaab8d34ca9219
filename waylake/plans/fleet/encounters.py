"""Detect vehicle encounters with a spatiotemporal self-join, and group trips into convoys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, least, sequence, struct

from waylake.functions.clock import seconds, time_bucket
from waylake.functions.geo import distance_km, position_of
from waylake.operators.components import with_component
from waylake.operators.proximity import with_cell, with_cells_in_reach
from waylake.operators.skew import skew_join, salt_hot_keys
from waylake.scratch import materialize
from waylake.settings import BUCKET_ROWS


def _find_nearby_fix_pairs(
    fixes: DataFrame, radius_km: float, window_s: int
) -> DataFrame:
    """Return unique pairs of nearby fixes (``a``, ``b``, ``km``) from different trips and vehicles.

    The join key is the grid cell and time slot. The earlier fix is replicated to every bucket that
    could contain the later one, and hot buckets are salted to spread them across tasks.
    """
    cell_size_km, slot_s = 4 * radius_km, 2 * window_s
    fix = struct(
        "event_time", "trip_id", "vehicle_id", "progress_pct", "latitude", "longitude"
    )
    slot = time_bucket("event_time", slot_s)
    last_slot = time_bucket(col("event_time") + seconds(window_s), slot_s)
    later = fixes.select(fix.alias("later"), slot.alias("slot"))
    earlier = fixes.select(
        fix.alias("earlier"), explode(sequence(slot, last_slot)).alias("slot")
    )
    salted = salt_hot_keys(
        with_cell(later, position_of("later"), cell_size_km),
        with_cells_in_reach(earlier, position_of("earlier"), cell_size_km, radius_km),
        ["cell", "slot"],
        BUCKET_ROWS.get(fixes.sparkSession),
        unlike=("later.vehicle_id", "earlier.vehicle_id"),
    )
    return (
        salted.join()
        .where(
            "earlier.vehicle_id != later.vehicle_id AND earlier.trip_id != later.trip_id"
        )
        .where("earlier < later")
        .where(col("later.event_time") <= col("earlier.event_time") + seconds(window_s))
        .withColumn("km", distance_km(position_of("earlier"), position_of("later")))
        .where(col("km") <= radius_km)
        .selectExpr(
            "if(earlier.trip_id < later.trip_id, earlier, later) AS a",
            "if(earlier.trip_id < later.trip_id, later, earlier) AS b",
            "km",
        )
    )


def _count_distinct_percents(column: str) -> str:
    """Build SQL to count distinct values from 0 to 100, using two bitmasks to avoid a shuffle."""
    bitmasks = (
        f"bit_or(if({column} DIV 64 = {i}, shiftleft(1L, {column} % 64), 0))"
        for i in (0, 1)
    )
    return " + ".join(f"bit_count({mask})" for mask in bitmasks)


def find_encounters(
    fixes: DataFrame, radius_km: float = 0.1, window_s: int = 60
) -> DataFrame:
    """Return one row per pair of trips with fixes within ``radius_km`` and ``window_s``.

    ``fixes`` should be materialized.
    """
    return (
        _find_nearby_fix_pairs(fixes, radius_km, window_s)
        .groupBy(col("a.trip_id").alias("trip_a"), col("b.trip_id").alias("trip_b"))
        .agg(
            count("*").alias("contacts"),
            expr(_count_distinct_percents("a.progress_pct")).alias("stages_a"),
            expr(_count_distinct_percents("b.progress_pct")).alias("stages_b"),
            expr("min(least(a.event_time, b.event_time)) AS first_at"),
            expr("max(greatest(a.event_time, b.event_time)) AS last_at"),
            F.min("km").alias("closest_km"),
        )
    )


def find_convoys(encounters: DataFrame, min_stages: int = 5) -> DataFrame:
    """Group trips into convoys using connected components.

    Two trips share an edge if their encounter covers at least ``min_stages`` distinct progress
    percentages of each trip.
    """
    sustained_encounters = encounters.where(least("stages_a", "stages_b") >= min_stages)
    edges = materialize(sustained_encounters.select("trip_a", "trip_b"))
    trips = (
        edges.selectExpr("explode(array(trip_a, trip_b)) AS trip_id")
        .groupBy("trip_id")
        .agg(count("*").alias("companions"))
    )
    members = with_component(trips, "trip_id", edges, "convoy_id")
    sizes = members.groupBy("convoy_id").agg(count("*").alias("convoy_size"))
    return skew_join(members, sizes, "convoy_id").select(
        "trip_id", *sizes.columns, "companions"
    )
