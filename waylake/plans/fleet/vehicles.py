"""History and statistics per vehicle and per vehicle model.

Daily windows need no skew handling: the number of days bounds each partition, even for hot keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    hour,
    percentile_approx,
    struct,
    unix_date,
)

from waylake.functions.clock import (
    DAY,
    seconds,
    seconds_between,
    time_bucket,
    time_bucket_start,
)
from waylake.functions.geo import POSITION
from waylake.operators.frames import max_row_per_key
from waylake.operators.ordering import Ordering
from waylake.plans.trips.tracks import Tracks


def build_model_history(fixes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per run of a vehicle's fixes with the same model.

    Differences in case or surrounding spaces do not start a new version. ``valid_to`` is null for
    each vehicle's current version. ``fixes`` should be materialized.
    """
    order_cols = ("event_time", "trip_id", "progress_pct")
    reports = fixes.where("model IS NOT NULL").selectExpr(
        "vehicle_id", *order_cols, "model", "lower(trim(model)) AS plain"
    )
    ordering = Ordering.of(reports, ["vehicle_id"], order_cols)
    reports = ordering.lag(ordering.spread(reports, fixes.count()), earlier="plain")
    versions = (
        ordering.number_runs(reports, "version_no", expr("plain = earlier"))
        .groupBy("vehicle_id", "version_no")
        .agg(
            F.min(struct(*order_cols, "model")).alias("opening"),
            count("*").alias("fixes"),
        )
        .select("vehicle_id", "version_no", "fixes", "opening.*")
    )
    return ordering.lead(versions, valid_to="event_time").selectExpr(
        "vehicle_id",
        "version_no",
        "model",
        "event_time AS valid_from",
        "valid_to",
        "fixes",
    )


def _with_registered_model(df: DataFrame, vehicles: DataFrame) -> DataFrame:
    return df.drop("model").join(
        vehicles.select("vehicle_id", "model"), "vehicle_id", "left"
    )


def compute_daily_usage(
    tracks: Tracks, vehicles: DataFrame, min_speed_kmh: float = 3
) -> DataFrame:
    """Compute daily trips, distance and driving time per vehicle, plus 7-day and cumulative km."""
    daily_window = Window.partitionBy("vehicle_id").orderBy(unix_date("event_date"))
    daily_usage = (
        tracks.steps()
        .groupBy(
            "trip_id", "vehicle_id", col("event_time").cast("date").alias("event_date")
        )
        .agg(
            count("*").alias("fixes"),
            expr("sum(if(plausible, km, 0)) AS km"),
            expr(
                f"sum(if(plausible AND speed_kmh > {min_speed_kmh}, duration_s, 0)) AS moving_s"
            ),
        )
        .groupBy("vehicle_id", "event_date")
        .agg(
            count("*").alias("trip_count"),
            *(F.sum(name).alias(name) for name in ("fixes", "km", "moving_s")),
        )
    )
    return _with_registered_model(daily_usage, vehicles).select(
        "vehicle_id",
        "event_date",
        "model",
        "fixes",
        "trip_count",
        "km",
        "moving_s",
        F.sum("km").over(daily_window.rangeBetween(-6, 0)).alias("km_7d"),
        F.sum("km").over(daily_window).alias("km_total"),
    )


def build_daily_snapshot(
    fixes: DataFrame, vehicles: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return each registered vehicle's last known position at the start of each operating day.

    An operating day has at least one trip request. Fixes are first aggregated to the latest one at
    or before each midnight, then forward-filled across days.
    """
    snapshot_day = time_bucket(col("event_time") - seconds(1), DAY) + 1
    latest_fixes = fixes.groupBy("vehicle_id", snapshot_day.alias("day")).agg(
        F.max(struct("event_time", "progress_pct", "trip_id", *POSITION)).alias("fix")
    )
    operating_days = trips.agg(collect_set(time_bucket("requested_at", DAY))).scalar()
    date_spine = vehicles.withColumn("days", operating_days).selectExpr(
        "vehicle_id", "explode(days) AS day", "true AS is_wanted"
    )
    return (
        date_spine.unionByName(latest_fixes, allowMissingColumns=True)
        .withColumn(
            "fix", F.max("fix").over(Window.partitionBy("vehicle_id").orderBy("day"))
        )
        .where("is_wanted")
        .select(
            time_bucket_start("day", DAY).cast("date").alias("snapshot_date"),
            "vehicle_id",
            "fix.trip_id",
            "fix.progress_pct",
            "fix.latitude",
            "fix.longitude",
            seconds_between("fix.event_time", time_bucket_start("day", DAY)).alias(
                "age_s"
            ),
        )
    )


def compute_progress_funnel(extents: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count the trips that reported reaching each progress milestone, per registered model."""
    stages = {"reached_25": 25, "reached_50": 50, "reached_75": 75, "arrived": 100}
    counts = (
        count_if(col("max_progress") >= pct).alias(name) for name, pct in stages.items()
    )
    return (
        _with_registered_model(extents, vehicles)
        .groupBy("model")
        .agg(count("*").alias("started"), *counts)
        .selectExpr("*", "arrived / started AS arrival_rate")
    )


def compute_speed_quantiles(
    legs: DataFrame, vehicles: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate p50, p85 and p95 speeds per registered model and hour of day."""
    percentiles = (50, 85, 95)
    speeds = percentile_approx(
        "speed_kmh", [pct / 100 for pct in percentiles], int(1 / rank_error)
    )
    return (
        _with_registered_model(legs, vehicles)
        .groupBy("model", hour("event_time").alias("hour_of_day"))
        .agg(count("*").alias("legs"), speeds.alias("speeds"))
        .withColumns(
            {f"p{pct}_kmh": col("speeds")[i] for i, pct in enumerate(percentiles)}
        )
        .drop("speeds")
    )


def audit_vehicle_registry(reports: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Reconcile the registry with the latest report of each registered or reporting vehicle."""
    latest_reports = max_row_per_key(
        reports, ["vehicle_id"], ["event_time", "progress_pct", "model"]
    )
    registry = vehicles.withColumnRenamed("model", "registered_model")
    return registry.join(latest_reports, "vehicle_id", "full").selectExpr(
        "vehicle_id",
        "registered_model",
        "model AS reported_model",
        "event_time AS last_seen_at",
        """CASE WHEN busy IS NULL THEN 'unregistered'
                WHEN event_time IS NULL THEN 'never_heard'
                WHEN registered_model IS NULL AND model IS NOT NULL THEN 'model_unregistered'
                WHEN lower(trim(model)) != lower(trim(registered_model)) THEN 'wrong_model'
                WHEN busy != (progress_pct < 100) THEN 'stale_state'
                ELSE 'ok'
           END AS verdict""",
    )
