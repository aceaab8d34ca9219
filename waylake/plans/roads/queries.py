"""Route and road-network jobs over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waylake.operators.polylines import simplify
from waylake.plans.ingest.messages import decode_events
from waylake.plans.places.gazetteer import parse_place_lines
from waylake.plans.roads.map_matching import match_tracks
from waylake.plans.roads.routes import profile_routes, get_usable_routes
from waylake.plans.trips.tracks import Tracks
from waylake.scratch import materialize, new_scratch_path
from waylake.sources.inputs import Inputs
from waylake.sources.lake import Lake


def _load_routes(inputs: Inputs) -> DataFrame:
    return get_usable_routes(inputs["route_documents"])


def route_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each route and report its vertex count, length, planned time and bounding box."""
    return profile_routes(Inputs(spark, data_dir)["route_documents"])


def route_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each route's polyline with a tolerance of 25 metres."""
    return simplify(
        _load_routes(Inputs(spark, data_dir)).select("route_id", "vertices"), 0.025
    )


def track_map_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each trip's most likely road path from its noisy positions."""
    inputs = Inputs(spark, data_dir)
    return match_tracks(Tracks.from_inputs(inputs), _load_routes(inputs))
