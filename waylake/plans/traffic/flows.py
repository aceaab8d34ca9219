"""Traffic flows between localities: origin-destination matrix, corridors, centrality and zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from waylake.functions.clock import seconds_between
from waylake.functions.geo import position_of
from waylake.operators.communities import detect_communities
from waylake.operators.pagerank import pagerank
from waylake.operators.quantiles import quantile, ranked_values
from waylake.plans.places.geocoder import Geocoder
from waylake.plans.trips.episodes import locality_visits
from waylake.plans.trips.tracks import Tracks
from waylake.scratch import materialize


def build_origin_destination_matrix(
    extents: DataFrame, geocoder: Geocoder
) -> DataFrame:
    """Return the count and median duration of completed trips per origin-destination pair."""
    od_keys = ["origin", "destination"]
    completed = extents.where("arrived_at IS NOT NULL")
    completed = geocoder.locate(completed, position_of("first_fix"), origin="label")
    completed = geocoder.locate(completed, position_of("last_fix"), destination="label")
    trips = materialize(
        completed.select(
            *od_keys,
            "vehicle_id",
            seconds_between("started_at", "arrived_at").alias("seconds"),
        )
    )
    counts = trips.groupBy(*od_keys).agg(
        count("*").alias("trip_count"),
        count_distinct("vehicle_id").alias("vehicle_count"),
    )
    medians = (
        ranked_values(trips, od_keys, "seconds")
        .groupBy(*od_keys)
        .agg(quantile("seconds", 0.5).alias("median_duration_s"))
    )
    # Each window partition has at most one row per locality, regardless of trip volume.
    origin_total = F.sum("trip_count").over(Window.partitionBy("origin"))
    return counts.join(medians, od_keys).withColumn(
        "origin_share", col("trip_count") / origin_total
    )


def find_frequent_corridors(
    tracks: Tracks, geocoder: Geocoder, max_stages: int = 4, min_trips: int = 3
) -> DataFrame:
    """Find sequences of two or more consecutive localities in at least ``min_trips`` trips."""
    stages = [f"stage_{number}" for number in range(1, max_stages + 1)]
    visits = locality_visits(tracks, geocoder).withColumnRenamed("locality", stages[0])
    for stage, next_stage in zip(stages, stages[1:]):
        visits = tracks.order.lead(visits, **{next_stage: stage})
    lengths = ", ".join(
        f"if({stage} IS NULL, NULL, {n})" for n, stage in enumerate(stages[1:], 2)
    )
    prefix = (
        f"if(stages >= {n}, {stage}, NULL) AS {stage}"
        for n, stage in enumerate(stages, 1)
    )
    return (
        visits.selectExpr("*", f"explode(array({lengths})) AS stages")
        .where("stages IS NOT NULL")
        .selectExpr("trip_id", "stages", *prefix)
        .groupBy(*stages, "stages")
        .agg(
            count_distinct("trip_id").alias("trip_count"), count("*").alias("passages")
        )
        .where(col("trip_count") >= min_trips)
    )


def build_locality_graph(
    tracks: Tracks, geocoder: Geocoder
) -> tuple[DataFrame, DataFrame]:
    """Return visited localities (``node``) and transitions (``source``, ``target``, ``weight``).

    Both read from a materialized aggregate whose size depends on the gazetteer, not traffic volume.
    """
    geocoded = geocoder.locate(tracks.fixes, target="label")
    arrivals = materialize(
        tracks.order.lag(geocoded, source="target")
        .where("source IS DISTINCT FROM target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return arrivals.selectExpr("target AS node").distinct(), arrivals.where(
        "source IS NOT NULL"
    )


def compute_locality_pagerank(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute PageRank and weighted in- and out-degree per node of ``build_locality_graph``."""

    def sum_weights(endpoint_col: str, output_col: str) -> DataFrame:
        return edges.groupBy(col(endpoint_col).alias("node")).agg(
            F.sum("weight").alias(output_col)
        )

    return (
        pagerank(nodes, edges)
        .join(sum_weights("target", "moves_in"), "node", "left")
        .join(sum_weights("source", "moves_out"), "node", "left")
        .fillna(0, ["moves_in", "moves_out"])
        .selectExpr("node AS locality", "moves_in", "moves_out", "score")
    )


def detect_mobility_zones(
    nodes: DataFrame, edges: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Group the localities from ``build_locality_graph`` into zones using community detection.

    Each zone is labelled by its first locality. ``moves_inside`` and ``moves_across`` count a
    locality's intra-zone and inter-zone transitions, both inbound and outbound.
    """
    zones = materialize(detect_communities(nodes, edges, resolution)).toDF(
        "locality", "zone"
    )
    sizes = zones.groupBy("zone").agg(count("*").alias("zone_size"))
    traffic = (
        edges.join(zones.toDF("source", "from_zone"), "source")
        .join(zones.toDF("target", "to_zone"), "target")
        .selectExpr(
            "explode(array(source, target)) AS locality",
            "from_zone = to_zone AS inside",
            "weight",
        )
        .groupBy("locality")
        .agg(
            expr("sum(if(inside, weight, 0)) AS moves_inside"),
            expr("sum(if(inside, 0, weight)) AS moves_across"),
        )
    )
    return (
        zones.join(sizes, "zone")
        .join(traffic, "locality", "left")
        .fillna(0, ["moves_inside", "moves_across"])
        .select("locality", "zone", "zone_size", "moves_inside", "moves_across")
    )
