"""Live tables built on stateful streaming aggregations, with one small state row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, try_divide, when, window

from waylake.functions.clock import MINUTE, seconds, seconds_between
from waylake.functions.geo import POSITION
from waylake.plans.ingest.messages import parse_messages, value_bytes
from waylake.plans.ingest.validation import validate_rows, get_valid_messages
from waylake.schemas import ARRIVAL_ORDER
from waylake.streaming.live_table import LiveTable


class LatestPositions(LiveTable):
    """Each vehicle's latest report, with its locality and whether it is on a trip."""

    schema = """vehicle_id string, trip_id string, progress_pct int, event_time timestamp_ntz,
        model string, latitude double, longitude double, locality string, busy boolean"""
    key = ("vehicle_id",)
    needs_geocoder = True

    def prepare(self, messages: DataFrame) -> DataFrame:
        report = struct(
            "event_time", "progress_pct", *ARRIVAL_ORDER, "trip_id", "model", *POSITION
        )
        latest = (
            get_valid_messages(messages)
            .groupBy("vehicle_id")
            .agg(F.max(report).alias("report"))
        )
        return latest.selectExpr(
            "vehicle_id", "report.*", "report.progress_pct < 100 AS busy"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(self.geocoder.locate(batch, locality="label"), batch_id)


class TripStatus(LiveTable):
    """Each trip's progress, status (en route, stalled or arrived) and estimated time remaining.

    Invalid messages are grouped under a null trip id, since they also advance the broker time.
    """

    schema = """trip_id string, min_pct int, max_pct int, first_at timestamp_ntz,
        last_at timestamp_ntz, last_heard timestamp_ntz, remaining_s double"""
    key = ("trip_id",)
    stalled_after_s = 30 * MINUTE

    def prepare(self, messages: DataFrame) -> DataFrame:
        estimate_s = try_divide(
            seconds_between("first_at", "last_at") * expr("100 - max_pct"),
            expr("max_pct - min_pct"),
        )
        return (
            validate_rows(parse_messages(messages, "broker_time"))
            .groupBy(expr("if(reason IS NULL, key, NULL) AS trip_id"))
            .agg(
                F.min("progress_pct").alias("min_pct"),
                F.max("progress_pct").alias("max_pct"),
                F.min("event_time").alias("first_at"),
                F.max("event_time").alias("last_at"),
                F.max("broker_time").alias("last_heard"),
            )
            .withColumn(
                "remaining_s", when(col("max_pct") == 100, 0.0).otherwise(estimate_s)
            )
        )

    def read(self) -> DataFrame:
        """Derive the status at read time, because a trip can stall without any new message."""
        trips = self.table.read()
        inactivity = trips.agg(F.max("last_heard")).scalar() - col("last_heard")
        status = (
            when(col("max_pct") == 100, "arrived")
            .when(inactivity > seconds(self.stalled_after_s), "stalled")
            .otherwise("en_route")
        )
        with_status = trips.select(
            "trip_id", status.alias("status"), *trips.columns[1:]
        )
        return with_status.where("trip_id IS NOT NULL")


class IngestHealth(LiveTable):
    """Topic volume and share of invalid messages, in one-hour windows sliding every 15 minutes."""

    schema = """window_start timestamp_ntz, messages bigint, value_bytes bigint, invalid bigint,
        invalid_share double"""
    key = ("window_start",)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            validate_rows(
                parse_messages(messages, "broker_time", value_bytes().alias("bytes"))
            )
            .groupBy(window("broker_time", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("messages"),
                F.sum("bytes").alias("value_bytes"),
                count("reason").alias("invalid"),
            )
            .selectExpr(
                "*",
                "window.start AS window_start",
                "invalid / messages AS invalid_share",
            )
        )
