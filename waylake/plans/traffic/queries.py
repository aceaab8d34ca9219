"""Traffic reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from waylake.plans.ingest.validation import load_fixes, get_valid_reports
from waylake.plans.places.geocoder import Geocoder
from waylake.plans.traffic import flows, volumes
from waylake.plans.trips.tracks import Tracks, compute_trip_extents
from waylake.sources.inputs import Inputs
from waylake.sources.lake import Lake


def _load_fixes_and_geocoder(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Geocoder]:
    inputs = Inputs(spark, data_dir)
    return load_fixes(inputs), Geocoder.from_inputs(inputs)


def _load_tracks_and_geocoder(
    spark: SparkSession, data_dir: str
) -> tuple[Tracks, Geocoder]:
    inputs = Inputs(spark, data_dir)
    return Tracks.from_inputs(inputs), Geocoder.from_inputs(inputs)


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by locality, province, region and country in one table."""
    fixes, geocoder = _load_fixes_and_geocoder(spark, data_dir)
    return volumes.rollup_by_area(fixes, geocoder)


def top_localities_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each province's top five localities by weekly trips, with the previous week's count."""
    fixes, geocoder = _load_fixes_and_geocoder(spark, data_dir)
    return volumes.rank_top_localities(fixes, geocoder)


def density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap pyramid of positions on standard web map tiles."""
    return volumes.build_tile_pyramid(load_fixes(Inputs(spark, data_dir)))


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells with at least 0.1% of all reports, using a sketch instead of exact counts."""
    return volumes.find_heavy_hitter_cells(
        get_valid_reports(Inputs(spark, data_dir)["landing_positions"])
    )


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed trips between each pair of localities, with their median travel time."""
    fixes, geocoder = _load_fixes_and_geocoder(spark, data_dir)
    return flows.build_origin_destination_matrix(compute_trip_extents(fixes), geocoder)


def frequent_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of consecutively visited localities."""
    return flows.find_frequent_corridors(*_load_tracks_and_geocoder(spark, data_dir))


def locality_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score localities by PageRank centrality in the traffic flow graph."""
    return flows.compute_locality_pagerank(
        *flows.build_locality_graph(*_load_tracks_and_geocoder(spark, data_dir))
    )


def mobility_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster localities into operating zones with high intra-zone and low inter-zone traffic."""
    return flows.detect_mobility_zones(
        *flows.build_locality_graph(*_load_tracks_and_geocoder(spark, data_dir))
    )
