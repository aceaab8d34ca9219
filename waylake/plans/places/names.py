"""Fuzzy place name matching that tolerates case, accents, surrounding whitespace and typos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from waylake.functions.geo import END, PLACE, distance_km
from waylake.functions.text import finite_or_null, fold_name
from waylake.operators.density import density_clusters
from waylake.operators.edit_distance import edit_distance_join
from waylake.operators.frames import min_row_per_key
from waylake.operators.skew import skew_join
from waylake.plans.places.gazetteer import is_populated, filter_numeric_coordinates
from waylake.scratch import materialize

MAX_EDITS = 2
DUPLICATE_RADIUS_KM = 2.0


def match_destinations(
    trips: DataFrame, places: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Fuzzy-match each trip's free-text destination to a place, returning nulls if none matches.

    Candidates are ranked by edit distance, distance to the requested endpoint, then dump order.
    Each distinct spelling is normalized and matched once, regardless of how many trips use it.
    """
    # Treat null names as empty strings, since neither matches any place.
    trips = trips.select("trip_id", "dest_name", *END).fillna("", ["dest_name"])
    normalized_names = (
        trips.select("dest_name").distinct().withColumn("typed", fold_name("dest_name"))
    )
    request = struct("typed", *(finite_or_null(name).alias(name) for name in END))
    requests = materialize(
        skew_join(trips.distinct(), normalized_names, "dest_name").select(
            "trip_id", request.alias("request")
        )
    )
    named_places = materialize(
        filter_numeric_coordinates(places.where("name IS NOT NULL")).select(
            "line_no",
            col("name").alias("place_name"),
            fold_name("name").alias("folded"),
            *PLACE
        )
    )
    name_matches = edit_distance_join(
        requests.select("request.typed").where("typed != ''").distinct(),
        named_places.select("folded").distinct(),
        max_edits,
    )
    min_edits = name_matches.groupBy("typed").agg(F.min("edits").alias("edits"))
    candidates = (
        requests.select("request", "request.*")
        .distinct()
        .join(
            name_matches.join(min_edits, ["typed", "edits"]).join(
                named_places, "folded"
            ),
            "typed",
        )
        .withColumn("km", distance_km(END, PLACE))
    )
    best_matches = min_row_per_key(
        candidates, ["request"], ["km", "line_no", "place_name", "edits"]
    )
    matched = skew_join(requests, best_matches, "request", "left")
    return matched.select("trip_id", "line_no", "place_name", "edits")


def find_duplicate_localities(
    places: DataFrame, radius_km: float = DUPLICATE_RADIUS_KM
) -> DataFrame:
    """Transitively cluster nearby same-name localities; each cluster's first line is canonical."""
    localities = materialize(
        filter_numeric_coordinates(places.where(is_populated())).select(
            col("line_no").alias("id"), fold_name("name").alias("realm"), *PLACE
        )
    )
    clusters = density_clusters(
        localities.where("realm != ''"), radius_km, min_points=1
    )
    members = localities.join(clusters, "id", "left").select(
        col("id").alias("line_no"), coalesce("cluster", "id").alias("keep_line_no")
    )
    sizes = members.groupBy("keep_line_no").agg(count("*").alias("group_size"))
    return skew_join(members, sizes, "keep_line_no").select(
        "line_no", "keep_line_no", "group_size"
    )
