"""Traffic volumes by administrative area and by grid cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    unix_date,
)

from waylake.functions.clock import week_start
from waylake.functions.geo import POSITION, web_tile
from waylake.operators.density import density_clusters
from waylake.plans.places.geocoder import Geocoder
from waylake.scratch import materialize

# Each HyperLogLog sketch has 2**13 registers (about 4 KB) and a standard error near 1%.
_HLL_LG_CONFIG_K = 13


def rollup_by_area(fixes: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Count fixes and exact distinct trips and vehicles by locality, province, region and total."""
    area_cols = ("comunidad", "province", "name")
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'locality' WHEN 1 THEN 'province'"
        " WHEN 3 THEN 'comunidad' ELSE 'all' END"
    )
    return (
        geocoder.locate(fixes, **dict(zip(area_cols, area_cols)))
        .groupBy("trip_id", "vehicle_id", *area_cols)
        .count()
        .rollup(*area_cols)
        .agg(
            grain.alias("grain"),
            F.sum("count").alias("fixes"),
            count_distinct("trip_id").alias("trip_count"),
            count_distinct("vehicle_id").alias("vehicle_count"),
        )
        .select("grain", *area_cols, "fixes", "trip_count", "vehicle_count")
    )


def rank_top_localities(
    fixes: DataFrame, geocoder: Geocoder, top_n: int = 5
) -> DataFrame:
    """Rank each province's top localities by weekly trips, with the previous week's count.

    The windows run over weekly aggregates, so the numbers of localities and weeks bound their size.
    """
    by_week = Window.partitionBy("province", "name").orderBy(unix_date("week_start"))
    by_traffic = Window.partitionBy("week_start", "province").orderBy(
        desc("trip_count"), "name"
    )
    return (
        geocoder.locate(fixes, province="province", name="name")
        .groupBy(week_start("event_time").alias("week_start"), "province", "name")
        .agg(count_distinct("trip_id").alias("trip_count"))
        .withColumn(
            "previous_trip_count",
            F.sum("trip_count").over(by_week.rangeBetween(-7, -7)),
        )
        .withColumn("ranking", row_number().over(by_traffic))
        .where(col("ranking") <= top_n)
        .select(
            "week_start",
            "province",
            "ranking",
            "name",
            "trip_count",
            "previous_trip_count",
        )
        .fillna(0, ["previous_trip_count"])
    )


def build_tile_pyramid(
    fixes: DataFrame, zooms: Sequence[int] = (6, 9, 12, 15)
) -> DataFrame:
    """Count fixes and distinct vehicles per web map tile, rolling up from the highest zoom."""
    max_zoom = max(zooms)
    x, y = web_tile(POSITION, max_zoom)
    return (
        fixes.where("abs(latitude) <= 85")
        .groupBy(x.alias("x"), y.alias("y"), "vehicle_id")
        .count()
        .withColumn("zoom", explode(lit(list(zooms))))
        .groupBy(
            "zoom",
            *(
                expr(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}")
                for axis in "xy"
            ),
        )
        .agg(
            F.sum("count").alias("fixes"),
            count_distinct("vehicle_id").alias("vehicle_count"),
        )
    )


def build_daily_sketches(fixes: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Count fixes and build fixed-size vehicle and trip HLL sketches per province and day."""
    return (
        geocoder.locate(fixes, province="province")
        .groupBy("province", col("event_time").cast("date").alias("event_date"))
        .agg(
            count("*").alias("fixes"),
            hll_sketch_agg("vehicle_id", _HLL_LG_CONFIG_K).alias("vehicle_sketch"),
            hll_sketch_agg("trip_id", _HLL_LG_CONFIG_K).alias("trip_sketch"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and trips per province and day from ``build_daily_sketches``.

    Rows with a null date cover all days. Filter the sketches first to cover any other period.
    """
    estimates = (
        hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(f"{name}_estimate")
        for name in ("vehicle", "trip")
    )
    periods = sketches.withColumn(
        "event_date", expr("explode(array(event_date, NULL))")
    )
    return periods.groupBy("province", "event_date").agg(
        F.sum("fixes").alias("fixes"), *estimates
    )


def find_heavy_hitter_cells(reports: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find 0.01-degree grid cells with at least ``min_share`` of all reports, using a sketch.

    All such cells are returned, and none below half that share. The frequent-items sketch
    overcounts by less than a quarter of that share, and its size depends only on ``min_share``.
    """
    cell_id = "shiftleft(floor(latitude * 100), 32) + (floor(longitude * 100) + 18000)"
    sketch = f"approx_top_k({cell_id}, {int(2 / min_share)}, {int(10 / min_share)})"
    return (
        reports.agg(expr(sketch).alias("cells"), count("*").alias("total_reports"))
        .selectExpr("total_reports", "inline(cells)")
        .where(col("count") >= 0.75 * min_share * col("total_reports"))
        .selectExpr(
            "int(shiftright(item, 32)) AS cell_lat",
            "int((item & 65535) - 18000) AS cell_lon",
            "count AS report_estimate",
            "total_reports",
        )
    )


def cluster_stop_hotspots(
    stops: DataFrame, radius_km: float = 0.2, min_stops: int = 3
) -> DataFrame:
    """Classify stops as core, border or noise, labelling hotspots by their minimum core stop ID."""
    points = stops.selectExpr(
        "struct(trip_id, stop_no) AS id",
        "latitude AS lat",
        "longitude AS lon",
        "'' AS realm",
    )
    return density_clusters(materialize(points), radius_km, min_stops).selectExpr(
        "id.*",
        "kind",
        "cluster.trip_id AS hotspot_trip_id",
        "cluster.stop_no AS hotspot_stop_no",
    )
