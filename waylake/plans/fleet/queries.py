"""Fleet reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from waylake.plans.fleet import schedule, vehicles
from waylake.plans.fleet.encounters import find_convoys, find_encounters
from waylake.plans.ingest.validation import union_valid_reports, load_fixes
from waylake.plans.trips.tracks import Tracks, compute_trip_extents
from waylake.scratch import materialize
from waylake.sources.inputs import Inputs
from waylake.sources.lake import Lake


def _materialize_fixes(inputs: Inputs) -> DataFrame:
    return materialize(load_fixes(inputs))


def _materialize_extents(inputs: Inputs) -> DataFrame:
    return materialize(compute_trip_extents(load_fixes(inputs)))


def vehicle_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the vehicle registry's models and busy flags against each vehicle's latest report."""
    inputs = Inputs(spark, data_dir)
    reports = union_valid_reports(
        inputs["landing_positions"], inputs["position_messages"]
    )
    return vehicles.audit_vehicle_registry(reports, inputs["vehicles"])


def vehicle_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's daily trips, distance and driving time, with running totals."""
    inputs = Inputs(spark, data_dir)
    return vehicles.compute_daily_usage(Tracks.from_inputs(inputs), inputs["vehicles"])


def fleet_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered vehicle's last known position at the start of each operating day."""
    inputs = Inputs(spark, data_dir)
    fixes = load_fixes(inputs)
    return vehicles.build_daily_snapshot(fixes, inputs["vehicles"], inputs["trips"])


def model_progress_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that reach each progress milestone, per vehicle model."""
    inputs = Inputs(spark, data_dir)
    return vehicles.compute_progress_funnel(
        compute_trip_extents(load_fixes(inputs)), inputs["vehicles"]
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed quantiles per vehicle model and hour of day."""
    inputs = Inputs(spark, data_dir)
    return vehicles.compute_speed_quantiles(
        Tracks.from_inputs(inputs).plausible_legs(), inputs["vehicles"]
    )


def vehicle_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips of the same vehicle that overlap in time."""
    return schedule.find_double_bookings(_materialize_extents(Inputs(spark, data_dir)))


def vehicle_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure idle time and empty repositioning between each vehicle's consecutive trips."""
    return schedule.compute_turnarounds(_materialize_extents(Inputs(spark, data_dir)))


def fleet_hourly_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent trips per hour, for fleet sizing."""
    return schedule.compute_hourly_concurrency(
        compute_trip_extents(load_fixes(Inputs(spark, data_dir)))
    )


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips whose vehicles came within 100 metres and a minute of each other."""
    return find_encounters(_materialize_fixes(Inputs(spark, data_dir)))


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trips that travelled together, as candidates for sharing a vehicle."""
    return find_convoys(find_encounters(_materialize_fixes(Inputs(spark, data_dir))))
