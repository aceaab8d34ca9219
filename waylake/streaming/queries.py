"""Streaming jobs that read from a directory of input tables.

Each job processes all available data in a temporary lake and returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession
from waylake.plans.places.gazetteer import (
    build_gazetteer_from_inputs,
    publish_gazetteer,
)
from waylake.plans.places.geocoder import Geocoder
from waylake.scratch import new_scratch_path
from waylake.sources.inputs import Inputs
from waylake.sources.lake import Lake
from waylake.streaming.activity import DistinctReports, LocalityWindows, VehicleSessions
from waylake.streaming.status import IngestHealth, LatestPositions, TripStatus
from waylake.streaming.trip_events import (
    DestinationArrivals,
    ProvinceCrossings,
    SilenceAlerts,
)


def stream_dedup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed positions to a table, dropping duplicates caused by producer retries."""
    live_table = DistinctReports(spark, new_scratch_path(spark, "distinct-reports"))
    return live_table.catch_up(Inputs(spark, data_dir).stream("position_messages"))


def stream_vehicle_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each vehicle's latest position, locality and busy state for the fleet map."""
    inputs = Inputs(spark, data_dir)
    live_table = LatestPositions(
        spark, new_scratch_path(spark, "latest"), Geocoder.from_inputs(inputs)
    )
    return live_table.catch_up(inputs.stream("position_messages"))


def stream_trip_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each trip's status, progress and a simple estimate of the remaining time."""
    live_table = TripStatus(spark, new_scratch_path(spark, "trip-status"))
    return live_table.catch_up(Inputs(spark, data_dir).stream("position_messages"))


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the topic's volume and invalid message rate over a one-hour sliding window."""
    live_table = IngestHealth(spark, new_scratch_path(spark, "ingest-health"))
    return live_table.catch_up(Inputs(spark, data_dir).stream("position_messages"))


def stream_locality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic per locality and 15-minute window, updating earlier windows with late data."""
    inputs = Inputs(spark, data_dir)
    live_table = LocalityWindows(
        spark, new_scratch_path(spark, "windows"), Geocoder.from_inputs(inputs)
    )
    return live_table.catch_up(inputs.stream("landing_positions"))


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's reports. Late data can extend or merge sessions."""
    live_table = VehicleSessions(spark, new_scratch_path(spark, "sessions"))
    return live_table.catch_up(Inputs(spark, data_dir).stream("landing_positions"))


def stream_destination_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and position streams to detect when each trip reached its destination."""
    inputs = Inputs(spark, data_dir)
    live_table = DestinationArrivals(spark, new_scratch_path(spark, "arrivals"))
    return live_table.catch_up(
        inputs.stream("trips"), inputs.stream("position_messages")
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when an active trip stops reporting, and close it when reports resume."""
    live_table = SilenceAlerts(spark, new_scratch_path(spark, "silences"))
    return live_table.catch_up(Inputs(spark, data_dir).stream("position_messages"))


def stream_province_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trips crossing province boundaries, correcting the results as late reports arrive."""
    inputs = Inputs(spark, data_dir)
    live_table = ProvinceCrossings(
        spark, new_scratch_path(spark, "crossings"), Geocoder.from_inputs(inputs)
    )
    return live_table.catch_up(inputs.stream("landing_positions"))
