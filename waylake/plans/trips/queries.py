"""Trip-level reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from waylake.plans.ingest.validation import union_valid_reports, load_fixes
from waylake.plans.places.gazetteer import parse_place_lines
from waylake.plans.places.geocoder import Geocoder
from waylake.plans.roads.routes import get_usable_routes
from waylake.plans.trips import adherence, playback
from waylake.plans.trips.tracks import Tracks, build_leg_report, compute_trip_extents
from waylake.schemas import TRACK_ORDER
from waylake.scratch import materialize, new_scratch_path
from waylake.sources.geojson import read_line_features, write_line_features
from waylake.sources.inputs import Inputs
from waylake.sources.lake import Lake


def trip_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive distance, time, speed and heading between consecutive positions of every trip."""
    return build_leg_report(Tracks.from_inputs(Inputs(spark, data_dir)))


def track_minute_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks to whole minutes so that trips can be replayed on a common timeline."""
    return playback.resample_to_minutes(Tracks.from_inputs(Inputs(spark, data_dir)))


def trip_track_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each trip's track as a GeoJSON line to a new directory, and read the result back."""
    lines = playback.build_track_lines(Tracks.from_inputs(Inputs(spark, data_dir)))
    output = output or new_scratch_path(spark, "tracks")
    write_line_features(lines, output)
    return read_line_features(spark, output, lines.drop("coordinates").schema)


def trip_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bookings with reports and master data to find unreported and misassigned trips."""
    inputs = Inputs(spark, data_dir)
    reports = union_valid_reports(
        inputs["landing_positions"], inputs["position_messages"]
    )
    return adherence.reconcile_trips(
        inputs["trips"], inputs["vehicles"], inputs["route_documents"], reports
    )


def route_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each trip deviated from its planned route."""
    inputs = Inputs(spark, data_dir)
    routes = get_usable_routes(inputs["route_documents"])
    return adherence.route_deviation(load_fixes(inputs), inputs["trips"], routes)


def trip_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual trip durations with the routing service's estimates, by weekday and hour."""
    inputs = Inputs(spark, data_dir)
    routes = get_usable_routes(inputs["route_documents"])
    return adherence.compute_delay_profile(
        compute_trip_extents(load_fixes(inputs)), inputs["trips"], routes
    )
