"""Resample tracks for playback and convert them to polylines for maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from waylake.functions.clock import (
    MINUTE,
    seconds_between,
    time_bucket,
    time_bucket_start,
)
from waylake.functions.geo import POSITION
from waylake.plans.trips.tracks import Tracks
from waylake.schemas import TRACK_ORDER


def resample_to_minutes(tracks: Tracks, max_gap_s: int = 600) -> DataFrame:
    """Linearly interpolate each trip's position at every whole minute within a plausible leg.

    Legs longer than ``max_gap_s`` are skipped.
    """
    first = time_bucket("previous.event_time", MINUTE) + 1
    last = time_bucket("event_time", MINUTE)
    fraction = seconds_between("previous.event_time", "minute_at") / col("duration_s")
    is_observed = col("minute_at") == col("event_time")

    def interpolate(name: str) -> Column:
        start = col(f"previous.{name}")
        end = col(name)
        return (
            when(is_observed, end)
            .otherwise(start + (end - start) * fraction)
            .alias(name)
        )

    return (
        tracks.legs()
        .where(f"plausible AND duration_s <= {max_gap_s}")
        .withColumn("minute", explode(when(first <= last, sequence(first, last))))
        .withColumn("minute_at", time_bucket_start("minute", MINUTE))
        .select(
            "trip_id",
            "leg_no",
            "minute_at",
            *map(interpolate, POSITION),
            is_observed.alias("observed"),
        )
    )


def build_track_lines(tracks: Tracks) -> DataFrame:
    """Build a polyline of [longitude, latitude] pairs for each trip with at least two fixes.

    A polyline is a single value, so this is the only report that collects a whole trip in one row.
    """
    point = struct(*TRACK_ORDER, array("longitude", "latitude").alias("pair"))
    return (
        tracks.fixes.groupBy("trip_id")
        .agg(
            min_by("vehicle_id", struct(*TRACK_ORDER)).alias("vehicle_id"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("points"),
            sort_array(collect_list(point))["pair"].alias("coordinates"),
        )
        .where("points >= 2")
    )
