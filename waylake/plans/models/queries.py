"""Machine learning queries over a directory of input tables.

Predictive models are trained on data before a cutoff and make predictions for the period after it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waylake.plans.ingest.validation import load_fixes
from waylake.plans.models import anomalies, demand, trip_outcomes
from waylake.plans.models.next_locality import predict_next_localities
from waylake.plans.places.geocoder import Geocoder
from waylake.plans.roads.routes import get_usable_routes
from waylake.plans.trips.tracks import Tracks, compute_trip_extents
from waylake.sources.inputs import Inputs

TRAINING_CUTOFF = datetime(2025, 5, 19)
FORECAST_CUTOFF = datetime(2025, 5, 26)


def _load_bookings(inputs: Inputs) -> DataFrame:
    routes = get_usable_routes(inputs["route_documents"])
    return trip_outcomes.build_booking_facts(
        inputs["trips"], inputs["vehicles"], routes
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict actual trip duration at booking time, refining the routing service's estimate."""
    inputs = Inputs(spark, data_dir)
    return trip_outcomes.predict_durations(
        _load_bookings(inputs), compute_trip_extents(load_fixes(inputs)), cutoff
    )


def remaining_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the remaining time to arrival at each position of an in-progress trip."""
    inputs = Inputs(spark, data_dir)
    return trip_outcomes.predict_remaining_times(
        Tracks.from_inputs(inputs), _load_bookings(inputs), cutoff
    )


def unfinished_trip_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict at booking time the probability that a trip never reports an arrival."""
    inputs = Inputs(spark, data_dir)
    return trip_outcomes.predict_unfinished(
        _load_bookings(inputs), compute_trip_extents(load_fixes(inputs)), cutoff
    )


def next_locality_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the next locality a vehicle will enter from its visit history."""
    inputs = Inputs(spark, data_dir)
    return predict_next_localities(
        Tracks.from_inputs(inputs), Geocoder.from_inputs(inputs), cutoff
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast a week of hourly trip requests per province, to position vehicles in advance."""
    inputs = Inputs(spark, data_dir)
    return demand.forecast_week(inputs["trips"], Geocoder.from_inputs(inputs), cutoff)


def depot_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose twelve depot locations close to trip origins."""
    return demand.place_depots(Inputs(spark, data_dir)["trips"])


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each trip from its speeds, stops, reporting gaps and path."""
    inputs = Inputs(spark, data_dir)
    routes = get_usable_routes(inputs["route_documents"])
    features = anomalies.extract_trip_features(
        Tracks.from_inputs(inputs), inputs["trips"], routes
    )
    return anomalies.compute_anomaly_scores(features)
