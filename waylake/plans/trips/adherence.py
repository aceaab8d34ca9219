"""Compare actual trips and position reports with bookings and planned routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    hour,
    try_divide,
    when,
)

from waylake.functions.clock import day_of_week, seconds_between
from waylake.functions.geo import POSITION
from waylake.operators.polylines import with_offset
from waylake.operators.quantiles import quantile, ranked_values
from waylake.scratch import materialize

# Shorter trip durations indicate a faulty clock and are treated as unknown.
MIN_DURATION_S = 60


def get_trip_durations(extents: DataFrame) -> DataFrame:
    """Return ``trip_id`` and start-to-arrival ``duration_s`` for trips with a valid duration."""
    duration = seconds_between("started_at", "arrived_at").alias("duration_s")
    return extents.select("trip_id", duration).where(
        col("duration_s") >= MIN_DURATION_S
    )


def reconcile_trips(
    trips: DataFrame, vehicles: DataFrame, routes: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return a ``verdict`` for each booked or reported trip: the first failed check, or ``ok``."""
    reported = (
        reports.groupBy("trip_id", "vehicle_id")
        .count()
        .groupBy("trip_id")
        .agg(
            F.sum("count").alias("reports"),
            expr("if(count(*) = 1, min(vehicle_id), NULL) AS sole_vehicle"),
        )
    )
    bookings = (
        trips.selectExpr("trip_id", "vehicle_id", "route_id", "true AS is_booked")
        .distinct()
        .join(
            vehicles.selectExpr("vehicle_id", "true AS has_vehicle"),
            "vehicle_id",
            "left",
        )
        .join(routes.selectExpr("route_id", "true AS has_route"), "route_id", "left")
    )
    return bookings.join(reported, "trip_id", "full").selectExpr(
        "trip_id",
        "vehicle_id AS booked_vehicle",
        "coalesce(reports, 0) AS reports",
        """CASE WHEN is_booked IS NULL THEN 'unbooked'
                WHEN has_vehicle IS NULL THEN 'unknown_vehicle'
                WHEN has_route IS NULL THEN 'unknown_route'
                WHEN reports IS NULL THEN 'silent'
                WHEN sole_vehicle IS DISTINCT FROM vehicle_id THEN 'wrong_vehicle'
                ELSE 'ok'
           END AS verdict""",
    )


def find_missing_events(scheduled: DataFrame, reports: DataFrame) -> DataFrame:
    """Summarize expected progress events that were never received, per ``scheduled_trips`` trip.

    A trip has at most 101 distinct progress values, so both arrays stay small at any report volume.
    """
    received = reports.groupBy("trip_id").agg(
        collect_set("progress_pct").alias("heard")
    )
    longest_gap = """aggregate(
        due,
        struct(0 AS current, 0 AS longest),
        (gap, pct) -> if(
            array_contains(lost, pct),
            struct(gap.current + 1 AS current, greatest(gap.longest, gap.current + 1) AS longest),
            struct(0 AS current, gap.longest AS longest)),
        gap -> gap.longest)"""
    return (
        scheduled.selectExpr("trip_id", "steps.progress_pct AS due")
        .join(received, "trip_id", "left")
        .withColumn("heard", coalesce("heard", array()))
        .withColumn("lost", array_except("due", "heard"))
        .selectExpr(
            "trip_id",
            "size(due) AS expected",
            "size(lost) AS missing",
            "array_min(lost) AS first_missing_pct",
            f"{longest_gap} AS longest_gap",
            "size(array_except(heard, due)) AS unexpected",
        )
    )


def route_deviation(
    fixes: DataFrame, trips: DataFrame, routes: DataFrame, off_route_km: float = 0.1
) -> DataFrame:
    """Summarize distance from the planned route for each trip with fixes and a usable route."""
    bookings = trips.select("trip_id", "route_id").dropna().distinct()
    points = materialize(
        fixes.select("trip_id", "progress_pct", *POSITION).join(bookings, "trip_id")
    )
    is_off_route = col("offset_km") > off_route_km
    return (
        with_offset(points, routes, "route_id")
        .groupBy("trip_id")
        .agg(
            count("*").alias("fixes"),
            count_if(is_off_route).alias("off_route"),
            F.min(when(is_off_route, col("progress_pct"))).alias("first_off_pct"),
            avg("offset_km").alias("mean_offset_km"),
            F.max("offset_km").alias("max_offset_km"),
        )
    )


def compute_delay_profile(
    extents: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    delay_threshold: float = 1.2,
) -> DataFrame:
    """Summarize completed trips' actual-to-planned duration ratios by request weekday and hour."""
    time_cols = {
        "day_of_week": day_of_week("requested_at"),
        "hour_of_day": hour("requested_at"),
    }
    ratios = (
        trips.select("trip_id", "route_id", "requested_at")
        .distinct()
        .join(
            routes.select("route_id", "planned_seconds").where("planned_seconds > 0"),
            "route_id",
        )
        .join(get_trip_durations(extents), "trip_id")
        .withColumns(
            {**time_cols, "ratio": try_divide("duration_s", "planned_seconds")}
        )
    )
    return (
        ranked_values(ratios, list(time_cols), "ratio")
        .groupBy(*time_cols)
        .agg(
            F.sum("copies").alias("trip_count"),
            expr(f"sum(if(ratio > {delay_threshold}D, copies, 0)) AS delayed"),
            quantile("ratio", 0.5).alias("median_ratio"),
            quantile("ratio", 0.9).alias("p90_ratio"),
        )
    )
