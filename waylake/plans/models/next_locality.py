"""Next-locality prediction using a variable-order Markov model with backoff."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode, xxhash64

from waylake.functions.clock import timestamp_literal
from waylake.operators.skew import skew_join
from waylake.plans.places.geocoder import Geocoder
from waylake.plans.trips.episodes import locality_visits
from waylake.plans.trips.tracks import Tracks, compute_trip_extents
from waylake.scratch import materialize


def predict_next_localities(
    tracks: Tracks, geocoder: Geocoder, cutoff: datetime, max_order: int = 5
) -> DataFrame:
    """Return the predicted and actual next locality for each visit in the test set.

    Trips started before ``cutoff`` form the training set, and the rest form the test set. A history
    is a trip's last 1 to ``max_order`` localities, and also encodes whether it reaches back past
    the start of the trip. The prediction is the most frequent successor of the longest history
    seen in training.
    """
    tracks = tracks.stored()
    visits = tracks.order.lead(
        locality_visits(tracks, geocoder), actual_next="locality"
    )
    history_cols = ["locality"]
    for depth in range(1, max_order):
        visits = tracks.order.lag(visits, **{f"back_{depth}": history_cols[-1]})
        history_cols.append(f"back_{depth}")
    history_hashes = array(
        *(
            xxhash64(lit(depth), *history_cols[: depth + 1])
            for depth in range(max_order)
        )
    )
    trip_splits = compute_trip_extents(tracks.fixes).select(
        "trip_id", (col("started_at") < timestamp_literal(cutoff)).alias("is_past")
    )
    visit_cols = ["trip_id", "visit_no", "locality", "actual_next"]
    visits = visits.select(*visit_cols, history_hashes.alias("histories"))
    visits = materialize(skew_join(visits, trip_splits, "trip_id"))
    visits = visits.select(
        *visit_cols, "is_past", posexplode("histories").alias("depth", "history")
    )

    top_transitions = (
        visits.where("is_past AND actual_next IS NOT NULL")
        .groupBy("locality", "history", "actual_next")
        .count()
        .groupBy("locality", "history")
        .agg(expr("min_by(actual_next, struct(-count, actual_next)) AS usual_next"))
    )
    return (
        skew_join(
            visits.where("NOT is_past"),
            top_transitions,
            ["locality", "history"],
            "left",
        )
        .groupBy(*visit_cols)
        .agg(
            expr(
                "max_by(usual_next, if(usual_next IS NULL, NULL, depth)) AS predicted_next"
            )
        )
    )
