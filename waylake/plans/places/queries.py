"""Gazetteer and geocoding jobs over a directory of input tables, writing to a temporary lake."""

from pyspark.sql import DataFrame, SparkSession

from waylake.plans.ingest.validation import load_fixes
from waylake.plans.places import names
from waylake.plans.places.build_job import run_gazetteer_job
from waylake.plans.places.deliveries import check_places, read_delivered_places
from waylake.plans.places.gazetteer import (
    GazetteerRules,
    build_gazetteer_from_inputs,
    parse_place_lines,
)
from waylake.plans.places.geocoder import (
    Geocoder,
    find_nearest_localities,
    to_staging,
    geocode_trip_endpoints,
)
from waylake.plans.places.refresh import (
    VersionedGazetteer,
    compare_localities,
    relabel_staging,
)
from waylake.scratch import new_scratch_path
from waylake.sources.inputs import Inputs
from waylake.sources.lake import Lake


def gazetteer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gazetteer of populated places, publish it with a second copy, and return it."""
    inputs = Inputs(spark, data_dir)
    return run_gazetteer_job(
        inputs["place_lines"],
        GazetteerRules.from_inputs(inputs),
        Lake.temporary(spark),
        copy_folder=new_scratch_path(spark, "gazetteer-copy"),
    )


def gazetteer_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the codes and places remaining after each build stage, to detect a bad download."""
    inputs = Inputs(spark, data_dir)
    return GazetteerRules.from_inputs(inputs).load_counts(inputs["place_lines"])


def province_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which provinces match only when the lookup key includes the region."""
    inputs = Inputs(spark, data_dir)
    return GazetteerRules.from_inputs(inputs).key_audit(inputs["place_lines"])


def place_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the places from every readable ZIP archive, with their fields as strings."""
    return read_delivered_places(
        Inputs(spark, data_dir)["place_archives"].drop("fetched_at")
    )


def delivered_place_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered place's province against its coordinates before merging."""
    inputs = Inputs(spark, data_dir)
    places = read_delivered_places(inputs["place_archives"])
    return check_places(
        places, GazetteerRules.from_inputs(inputs), Geocoder.from_inputs(inputs)
    )


def gazetteer_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered places into a stored gazetteer and return each locality's change type."""
    inputs = Inputs(spark, data_dir)
    rules = GazetteerRules.from_inputs(inputs)
    gazetteer = VersionedGazetteer.in_lake(spark, Lake.temporary(spark), rules)
    gazetteer.reset(inputs["place_lines"])
    before = gazetteer.localities()
    gazetteer.merge(read_delivered_places(inputs["place_archives"]))
    return compare_localities(before, gazetteer.localities())


def staging_relabel_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging, refresh the gazetteer, backfill the stored labels and report the changes."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    staging = lake.staging_table(spark)
    staging.append(
        to_staging(inputs["landing_positions"], Geocoder.from_inputs(inputs))
    )
    gazetteer = VersionedGazetteer.in_lake(
        spark, lake, GazetteerRules.from_inputs(inputs)
    )
    gazetteer.reset(inputs["place_lines"])
    gazetteer.merge(read_delivered_places(inputs["place_archives"]))
    return relabel_staging(staging, gazetteer.geocoder())


def position_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each landing position with its nearest locality, in one batch and without a shuffle."""
    inputs = Inputs(spark, data_dir)
    return to_staging(inputs["landing_positions"], Geocoder.from_inputs(inputs))


def trip_endpoint_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode the origin and destination of each trip request."""
    inputs = Inputs(spark, data_dir)
    return geocode_trip_endpoints(inputs["trips"], Geocoder.from_inputs(inputs))


def nearest_three_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each fix's three nearest localities, to show how distant or ambiguous its match is."""
    inputs = Inputs(spark, data_dir)
    return find_nearest_localities(
        load_fixes(inputs), build_gazetteer_from_inputs(inputs), count=3
    )


def approx_nearest_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each fix with a locality at most 500 metres farther away than the nearest one."""
    inputs = Inputs(spark, data_dir)
    geocoder = Geocoder.approximate(build_gazetteer_from_inputs(inputs), slack_km=0.5)
    fixes = geocoder.locate(load_fixes(inputs), line_no="line_no", locality="label")
    return fixes.select("trip_id", "progress_pct", "event_time", "line_no", "locality")


def destination_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each trip's free-text destination to a place."""
    inputs = Inputs(spark, data_dir)
    return names.match_destinations(
        inputs["trips"], parse_place_lines(inputs["place_lines"])
    )


def duplicate_locality_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate localities in the dump and identify the canonical record for each group."""
    return names.find_duplicate_localities(
        parse_place_lines(Inputs(spark, data_dir)["place_lines"])
    )
