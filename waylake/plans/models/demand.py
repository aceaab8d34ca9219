"""Trip demand forecasting and depot placement."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, hour, lit, sequence, when

from waylake.functions.clock import (
    HOUR,
    day_of_week,
    timestamp_literal,
    time_bucket,
    time_bucket_start,
)
from waylake.functions.geo import KM_PER_DEGREE, START, has_valid_coordinates
from waylake.functions.text import finite_or_null
from waylake.operators.kmeans import kmeans
from waylake.plans.places.geocoder import Geocoder
from waylake.scratch import materialize_with_metrics

HOURS_PER_WEEK = 168

# The length of a degree of longitude at latitude 40, the middle of the country.
KM_PER_DEGREE_EAST = 85.18


def forecast_week(
    trips: DataFrame, geocoder: Geocoder, start: datetime, history_weeks: int = 3
) -> DataFrame:
    """Return forecast and actual requests per province and hour for the week from hour ``start``.

    Counts per province and hour are too sparse to forecast individually, so the forecast uses a
    Poisson model with three factors: province, hour of day and day type (weekday or weekend).
    """
    start_bucket = time_bucket(timestamp_literal(start), HOUR)
    requests = trips.select(
        "trip_id", "requested_at", *(finite_or_null(name).alias(name) for name in START)
    )
    requests = (
        requests.dropna()
        .distinct()
        .withColumn("hour", time_bucket("requested_at", HOUR) - start_bucket)
    )
    counts, metrics = materialize_with_metrics(
        geocoder.locate(requests, START, province="province")
        .where(col("hour").between(-history_weeks * HOURS_PER_WEEK, HOURS_PER_WEEK - 1))
        .groupBy("province", "hour")
        .agg(count("*").alias("actual")),
        total=expr("sum(if(hour < 0, actual, 0))"),
    )
    hour_start = time_bucket_start(col("hour") + start_bucket, HOUR)
    calendar_cols = {
        "hour_of_day": hour(hour_start),
        "is_weekend": day_of_week(hour_start) > 5,
    }
    history = counts.where("hour < 0").withColumns(calendar_cols)

    def compute_share(factor: str) -> DataFrame:
        return history.groupBy(factor).agg(
            (F.sum("actual") / metrics["total"]).alias(f"{factor}_share")
        )

    day_type_count = when(col("is_weekend"), 2).otherwise(5) * history_weeks
    base_daily_rate = lit(metrics["total"]) / day_type_count
    forecast = base_daily_rate * expr(
        "province_share * hour_of_day_share * is_weekend_share"
    )
    return (
        compute_share("province")
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .withColumns(calendar_cols)
        .join(compute_share("hour_of_day"), "hour_of_day", "left")
        .join(compute_share("is_weekend"), "is_weekend", "left")
        .join(counts, ["province", "hour"], "left")
        .select(
            "province",
            hour_start.alias("hour_start"),
            "actual",
            forecast.alias("forecast"),
        )
        .fillna(0, ["actual", "forecast"])
    )


def place_depots(trips: DataFrame, num_depots: int = 12) -> DataFrame:
    """Place depots by k-means on trip origins, with each depot's trip count and squared distance."""
    origins = (
        trips.select("trip_id", *START).where(has_valid_coordinates(START)).distinct()
    )
    points = origins.selectExpr(
        f"start_lat * {KM_PER_DEGREE}D AS y", f"start_lon * {KM_PER_DEGREE_EAST}D AS x"
    )
    return kmeans(points, num_depots).selectExpr(
        "cluster_no AS depot_no",
        f"y / {KM_PER_DEGREE}D AS lat",
        f"x / {KM_PER_DEGREE_EAST}D AS lon",
        "points AS trip_count",
        "squared AS squared_km",
    )
