"""Live tables that need exact distinct counts, keeping one small state row per distinct value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from waylake.functions.clock import MINUTE, floor_time, seconds, time_bucket
from waylake.functions.geo import POSITION
from waylake.operators.ordering import Ordering
from waylake.plans.ingest.validation import get_valid_messages, get_valid_reports
from waylake.schemas import FIX_COLUMNS, FIX_KEY, FIX_SCHEMA
from waylake.sources.load_table import AppendTable
from waylake.streaming.live_table import LiveTable


class DistinctReports(LiveTable):
    """Valid reports, deduplicated regardless of how late the duplicates arrive."""

    schema = FIX_SCHEMA
    key = FIX_KEY

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/table", self.schema, self.key)

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        # The state store compares keys bytewise, so add zero to normalize -0.0 to 0.0.
        reports_df = get_valid_messages(messages_df).withColumns(
            {name: col(name) + 0 for name in POSITION}
        )
        return reports_df.select(*FIX_COLUMNS).dropDuplicates()


class LocalityWindows(LiveTable):
    """Report, trip and vehicle counts per locality and 15-minute event-time window."""

    schema = """window_start timestamp_ntz, locality string, reports bigint, trip_count bigint,
        vehicle_count bigint"""
    key = ("window_start", "locality")
    sources = ("landing_positions",)
    needs_geocoder = True
    window_s = 15 * MINUTE

    def prepare(self, landing_df: DataFrame) -> DataFrame:
        reports_df = self.geocoder.locate(
            get_valid_reports(landing_df), locality="label"
        )
        reports_df = reports_df.withColumn(
            "window_start", floor_time("event_time", self.window_s)
        )
        ids_df = reports_df.unpivot(
            list(self.key), ["trip_id", "vehicle_id"], "kind", "member"
        )
        distinct_ids_df = ids_df.dropDuplicates().drop("member")
        return (
            distinct_ids_df.unionByName(
                reports_df.select(*self.key, lit("report").alias("kind"))
            )
            .groupBy(*self.key)
            .agg(
                expr("count_if(kind = 'report') AS reports"),
                expr("count_if(kind = 'trip_id') AS trip_count"),
                expr("count_if(kind = 'vehicle_id') AS vehicle_count"),
            )
        )


class VehicleSessions(LiveTable):
    """Activity sessions per vehicle, split on inactivity gaps longer than 30 minutes.

    Reports in a time bucket no longer than that gap always belong to the same session. The table
    stores each trip's time interval per bucket and merges the intervals on read, so a micro-batch
    updates only its own buckets, even when a session is unbounded.
    """

    schema = """vehicle_id string, slot bigint, trip_id string, started_at timestamp_ntz,
        ended_at timestamp_ntz, reports bigint"""
    key = ("vehicle_id", "slot", "trip_id")
    sources = ("landing_positions",)
    max_gap_s = 30 * MINUTE

    def prepare(self, landing_df: DataFrame) -> DataFrame:
        return (
            get_valid_reports(landing_df)
            .withColumn("slot", time_bucket("event_time", self.max_gap_s))
            .groupBy(*self.key)
            .agg(
                F.min("event_time").alias("started_at"),
                F.max("event_time").alias("ended_at"),
                count("*").alias("reports"),
            )
        )

    def read(self) -> DataFrame:
        """Merge the stored intervals into sessions.

        An interval starts a new session if all earlier ones ended over ``max_gap_s`` before it.
        """
        intervals_df = self.table.read()
        ordering = Ordering.of(intervals_df, ["vehicle_id"], ["started_at", "trip_id"])
        intervals_df = ordering.max_before(intervals_df, busy_until="ended_at")
        is_same_session = col("started_at") <= col("busy_until") + seconds(
            self.max_gap_s
        )
        session_start = when(is_same_session, None).otherwise(col("started_at"))
        return (
            ordering.running_max(intervals_df, opened_at=session_start)
            .groupBy("vehicle_id", col("opened_at").alias("started_at"))
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.sum("reports").alias("reports"),
                count_distinct("trip_id").alias("trip_count"),
            )
        )
