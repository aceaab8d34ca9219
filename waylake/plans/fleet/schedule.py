"""Trip interval analysis: overlaps, gaps and concurrency.

Overlaps are counted with a sweep line over start and end events, which avoids a self-join. All
functions read ``extents`` more than once, so it should be materialized.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from waylake.functions.clock import HOUR, floor_time, seconds_between
from waylake.functions.geo import distance_km, position_of
from waylake.operators.ordering import Ordering
from waylake.scratch import materialize

# Tie-break order for simultaneous events. Ends sort first so back-to-back trips do not overlap.
_END, _WHOLE_TRIP, _START = 0, 1, 2


def find_double_bookings(extents: DataFrame) -> DataFrame:
    """Find trips that overlap on a vehicle, with each one's conflict count and earliest conflict."""
    events_sql = f"""if(started_at = ended_at,
        array(struct(started_at AS time, {_WHOLE_TRIP} AS kind)),
        array(struct(started_at AS time, {_START} AS kind),
              struct(ended_at AS time, {_END} AS kind)))"""
    events = extents.selectExpr(
        "vehicle_id", "trip_id", "started_at", f"inline({events_sql})"
    )
    is_start = col("kind") != _END
    is_end = col("kind") != _START
    trip = struct("started_at", "trip_id")

    # Sweep in reverse order to aggregate the starts and ends that follow each event.
    sweep = Ordering.of(events, ["vehicle_id"], ["time", "kind", "trip_id"]).reversed()
    events = sweep.running_sum(
        events, starts=is_start.cast("int"), ends=is_end.cast("int")
    )
    events = sweep.min_before(
        events, outlasting=when(is_end, trip), following=when(is_start, trip)
    )

    # A trip overlaps the trips that end after its start, minus those that start after its end.
    ending_later = when(is_start, col("ends") - 1).otherwise(0)
    starting_later = when(is_end, col("starts") - is_start.cast("int")).otherwise(0)
    first_conflict_id = expr(
        "if(outlasting.trip_id = trip_id, following.trip_id, outlasting.trip_id)"
    )
    return (
        events.groupBy("trip_id", "vehicle_id")
        .agg(
            F.sum(ending_later - starting_later).alias("clashes"),
            F.max(when(is_start, first_conflict_id)).alias("first_clash"),
        )
        .where("clashes > 0")
    )


def compute_turnarounds(extents: DataFrame) -> DataFrame:
    """Compute each trip's idle time and repositioning distance since the vehicle's previous trip."""
    trip_end = expr(
        "struct(trip_id, ended_at, last_fix, arrived_at IS NOT NULL AS arrived)"
    )
    ordering = Ordering.of(extents, ["vehicle_id"], ["started_at", "trip_id"])
    reposition_km = distance_km(
        position_of("previous.last_fix"), position_of("first_fix")
    )
    return ordering.lag(extents, previous=trip_end).select(
        "trip_id",
        "vehicle_id",
        col("previous.trip_id").alias("previous_trip_id"),
        seconds_between("previous.ended_at", "started_at").alias("idle_s"),
        reposition_km.alias("reposition_km"),
        col("previous.arrived").alias("previous_arrived"),
    )


def compute_hourly_concurrency(extents: DataFrame) -> DataFrame:
    """Compute peak concurrency and its timestamp for each hour in which a trip starts or ends.

    Each hour is a separate window partition of at most 3,600 timestamps. Its peak is computed
    relative to the trips already active, which are counted with a running total across hours.
    """
    events_sql = """array(struct(started_at AS time, 1 AS started, 0 AS ended),
                     struct(ended_at AS time, 0 AS started, 1 AS ended))"""
    totals = [F.sum(name).alias(name) for name in ("started", "ended")]
    hour_window = Window.partitionBy("hour_start").orderBy("time")
    hourly_stats = materialize(
        extents.selectExpr(f"inline({events_sql})")
        .groupBy("time")
        .agg(*totals)
        .withColumn("hour_start", floor_time("time", HOUR))
        .withColumn(
            "rise", F.sum(expr("started - ended")).over(hour_window) + col("ended")
        )
        .groupBy("hour_start")
        .agg(
            *totals,
            F.max("rise").alias("rise"),
            expr("min_by(time, struct(-rise, time)) AS time"),
        )
    )
    ordering = Ordering.of(hourly_stats, [], ["hour_start"])
    return ordering.running_sum(
        hourly_stats, active_after=expr("started - ended")
    ).selectExpr(
        "hour_start",
        "started",
        "ended",
        "active_after - started + ended + rise AS peak_active",
        "if(rise > 0, time, hour_start) AS peak_at",
    )
