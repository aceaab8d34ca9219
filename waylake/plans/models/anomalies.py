"""Anomaly scoring of trips against a baseline of trips with similar route length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    expr,
    floor,
    greatest,
    lit,
    log,
    percentile_approx,
    when,
)

from waylake.plans.roads.routes import length_km
from waylake.plans.trips.adherence import route_deviation
from waylake.plans.trips.tracks import Tracks
from waylake.scratch import materialize

# Trip features and the minimum scale used to normalize each. Without this floor, a feature that is
# zero for nearly all trips would give any other value an infinite deviation.
FEATURE_MIN_SCALES = {
    "moving_kmh": 10.0,
    "top_kmh": 10.0,
    "stopped_share": 0.1,
    "longest_silence_s": 120.0,
    "implausible_share": 0.05,
    "off_route_share": 0.05,
}

# Trips are compared within route length bands. Band percentiles are shrunk towards the fleet-wide
# ones using this pseudo-count, which stabilizes sparse bands and barely affects large ones.
_FLEET_PRIOR_WEIGHT = 50


def extract_trip_features(
    tracks: Tracks, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Compute the features in ``FEATURE_MIN_SCALES`` and route ``length_km`` per trip with fixes.

    Unknown values are null.
    """
    tracks = tracks.stored()
    routes = materialize(routes)
    is_moving = "plausible AND speed_kmh > 3"
    moving_s = f"sum(if({is_moving}, duration_s, 0))"
    driving_aggs = (
        f"try_divide(3600 * sum(if({is_moving}, km, 0)), {moving_s}) AS moving_kmh",
        "max(speed_kmh) FILTER (WHERE plausible) AS top_kmh",
        f"1 - try_divide({moving_s}, sum(if(plausible, duration_s, 0))) AS stopped_share",
        "double(max(duration_s)) AS longest_silence_s",
        "try_divide(count(km) - count_if(plausible), count(km)) AS implausible_share",
    )
    off_route_shares = route_deviation(tracks.fixes, trips, routes).selectExpr(
        "trip_id", "off_route / fixes AS off_route_share"
    )
    route_lengths = routes.select("route_id", length_km().alias("length_km"))
    planned_lengths = (
        trips.select("trip_id", "route_id")
        .distinct()
        .join(route_lengths, "route_id")
        .drop("route_id")
    )
    features = tracks.steps().groupBy("trip_id").agg(*map(expr, driving_aggs))
    return features.join(off_route_shares, "trip_id", "left").join(
        planned_lengths, "trip_id", "left"
    )


def compute_anomaly_scores(features: DataFrame) -> DataFrame:
    """Compute each trip's anomaly ``score`` and top contributing feature (``main_trait``).

    Takes the output of ``extract_trip_features``. A feature's deviation is its distance from the
    peer group median, scaled by the distance from that median to the 5th or 95th percentile. The
    score is the L2 norm of the deviations: near 1 is typical, and above 3 warrants review.
    """
    features = materialize(
        features.withColumn("band", floor(log(3.0, greatest("length_km", lit(1)))))
    )
    values = features.unpivot(
        ["trip_id", "band"], list(FEATURE_MIN_SCALES), "trait", "value"
    ).dropna()
    quantiles = percentile_approx("value", [0.05, 0.5, 0.95])
    peer_stats = values.groupBy("trait", "band").agg(
        quantiles.alias("peers"), count("*").alias("size")
    )
    fleet_stats = values.groupBy("trait").agg(quantiles.alias("fleet"))

    peer_weight = col("size") / (col("size") + _FLEET_PRIOR_WEIGHT)
    p05, median, p95 = (
        peer_weight * col("peers")[i] + (1 - peer_weight) * col("fleet")[i]
        for i in range(3)
    )
    min_scales = create_map(
        *(lit(x) for item in FEATURE_MIN_SCALES.items() for x in item)
    )
    min_scale = min_scales[col("trait")]
    scale = when(col("value") > median, p95 - median).otherwise(median - p05)
    scores = (
        values.join(peer_stats, ["trait", "band"])
        .join(fleet_stats, "trait")
        .withColumn(
            "deviation", F.abs(col("value") - median) / greatest(scale, min_scale)
        )
        .groupBy("trip_id")
        .agg(
            expr("sqrt(sum(deviation * deviation)) AS score"),
            expr("max_by(trait, struct(deviation, trait)) AS main_trait"),
        )
    )
    scored_df = features.join(scores, "trip_id", "left").fillna(0.0, ["score"])
    return scored_df.select("trip_id", "score", "main_trait", *FEATURE_MIN_SCALES)
