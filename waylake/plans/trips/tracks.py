"""Order GPS fixes into tracks and derive legs and trip summaries."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from waylake.functions.clock import seconds_between
from waylake.functions.geo import POSITION, bearing_deg, distance_km, position_of
from waylake.operators.ordering import Ordering, sample_for_boundaries
from waylake.plans.ingest.validation import deduplicate_reports, get_valid_reports
from waylake.schemas import TRACK_ORDER
from waylake.scratch import materialize
from waylake.sources.inputs import Inputs

# Leg speeds above this indicate a bad position or timestamp.
MAX_PLAUSIBLE_KMH = 250


@dataclass(frozen=True, eq=False)
class Tracks:
    """GPS fixes and their ordering within each trip: by progress, then event time."""

    fixes: DataFrame
    order: Ordering

    @classmethod
    def of(cls, fixes: DataFrame) -> "Tracks":
        """Build tracks from persisted fixes, such as those in the common layer."""
        return cls(fixes, Ordering.of(fixes, ["trip_id"], TRACK_ORDER))

    @classmethod
    def from_landing(cls, landing: DataFrame) -> "Tracks":
        """Build tracks from raw landing rows.

        Without hot keys, a single shuffle on ``trip_id`` serves both deduplication and all later
        per-trip operations. With hot keys, reports are deduplicated before that shuffle.
        """
        order = Ordering.from_sample(
            get_valid_reports(sample_for_boundaries(landing)), ["trip_id"], TRACK_ORDER
        )
        reports = get_valid_reports(landing)
        if not order.has_hot_keys:
            reports = reports.repartition("trip_id")
        return cls(deduplicate_reports(reports), order)

    @classmethod
    def from_inputs(cls, inputs: Inputs) -> "Tracks":
        return cls.from_landing(inputs["landing_positions"])

    def stored(self) -> "Tracks":
        """Return a copy with materialized fixes, for jobs that read them more than once."""
        return replace(self, fixes=materialize(self.fixes))

    def steps(self) -> DataFrame:
        """Return each fix with the ``previous`` fix and metrics for the leg between them.

        The metrics are ``km``, ``duration_s``, ``speed_kmh`` (null unless the duration is positive)
        and ``plausible``. For a trip's first fix, ``plausible`` is false and the rest are null.
        """
        fix = struct(*TRACK_ORDER, "vehicle_id", *POSITION)
        metrics = {
            "km": distance_km(position_of("previous"), POSITION),
            "duration_s": seconds_between("previous.event_time", "event_time"),
        }
        return (
            self.order.lag(self.fixes, previous=fix)
            .withColumns(metrics)
            .selectExpr(
                "*", "if(duration_s > 0, 3600 * km / duration_s, NULL) AS speed_kmh"
            )
            .selectExpr(
                "*", f"coalesce(speed_kmh <= {MAX_PLAUSIBLE_KMH}, false) AS plausible"
            )
        )

    def plausible_legs(self) -> DataFrame:
        """Return the legs with a known speed of at most ``MAX_PLAUSIBLE_KMH``."""
        return self.steps().where("plausible")

    def legs(self) -> DataFrame:
        """Return the steps that have a previous fix, numbered by ``leg_no`` starting at 1."""
        return self.order.number(self.steps().where("previous IS NOT NULL"), "leg_no")

    def summaries(self) -> DataFrame:
        """Build the trip fact table: vehicle, times, progress and distances per trip with fixes."""
        return _aggregate_by_trip(
            self.steps(),
            "coalesce(sum(km), 0) AS track_km",
            "sum(if(plausible, km, 0)) AS plausible_km",
            "max(if(plausible, speed_kmh, NULL)) AS top_speed_kmh",
        ).drop("first_fix", "last_fix")


def compute_trip_extents(fixes: DataFrame) -> DataFrame:
    """Return each trip's time range and endpoints. Unlike summaries, this needs no ordering."""
    return _aggregate_by_trip(fixes)


def _aggregate_by_trip(df: DataFrame, *extra_aggs: str) -> DataFrame:
    trips = df.groupBy("trip_id").agg(
        F.min(struct(*TRACK_ORDER, *POSITION, "vehicle_id", "model")).alias(
            "first_fix"
        ),
        F.max(struct(*TRACK_ORDER, *POSITION)).alias("last_fix"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        expr("min(if(progress_pct = 100, event_time, NULL)) AS arrived_at"),
        count("*").alias("fixes"),
        F.max("progress_pct").alias("max_progress"),
        *map(expr, extra_aggs),
    )
    return trips.select(
        "trip_id", "first_fix.vehicle_id", "first_fix.model", *trips.columns[1:]
    )


def build_leg_report(tracks: Tracks) -> DataFrame:
    """Return distance, duration, speed and bearing between consecutive fixes of each trip."""
    return tracks.legs().select(
        "trip_id",
        "leg_no",
        "vehicle_id",
        "progress_pct",
        col("event_time").alias("ended_at"),
        "km",
        "duration_s",
        "speed_kmh",
        bearing_deg(position_of("previous"), POSITION).alias("bearing_deg"),
        "plausible",
    )
