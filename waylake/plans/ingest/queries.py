"""Ingestion jobs over a directory of input tables. Jobs that write use a temporary lake."""

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from waylake.plans.ingest import connectivity, retention, topic_audit
from waylake.plans.ingest.messages import parse_messages
from waylake.plans.ingest.repair import repair_quarantined_rows
from waylake.plans.ingest.validation import get_rejected_rows
from waylake.schemas import INPUT_TABLES
from waylake.scratch import new_scratch_path
from waylake.sources.dated_json import export_json, read_json_export
from waylake.sources.inputs import Inputs
from waylake.sources.lake import Lake, configure_azure_auth

RETENTION_CUTOFF = datetime(2025, 5, 12)


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recorded topic in one batch, keeping each message's partition and offset."""
    messages = Inputs(spark, data_dir)["position_messages"]
    return parse_messages(messages, "topic_partition", "msg_offset")


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected landing rows that only have formatting errors, so they can be replayed."""
    return repair_quarantined_rows(
        get_rejected_rows(Inputs(spark, data_dir)["landing_positions"])
    )


def landing_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Archive trips that ended before the cutoff, and return both retained and archived rows."""
    table = Lake.temporary(spark).landing_table(spark)
    table.append(Inputs(spark, data_dir)["landing_positions"])
    retention.archive_expired_trips(table, cutoff)
    return table.read().unionByName(
        retention.read_archive(table), allowMissingColumns=True
    )


def dated_json_export(
    spark: SparkSession, data_dir: str, layer: str = "common"
) -> DataFrame:
    """Export trips and positions as date-partitioned JSON, and count the records read back."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    trips = inputs["trips"].withColumn("ingest_date", col("requested_at").cast("date"))
    arrival_date = col("broker_time").cast("date").alias("ingest_date")
    export_json(trips, lake, layer, "trips")
    export_json(
        parse_messages(inputs["position_messages"], arrival_date),
        lake,
        layer,
        "positions",
    )

    def read_export(name: str, schema: str, trip_id_col: str) -> DataFrame:
        records = read_json_export(spark, lake, layer, name, schema)
        return records.selectExpr(
            "ingest_date", "name", f"{trip_id_col} AS trip_id", "vehicle_id"
        )

    return (
        read_export("trips", INPUT_TABLES["trips"], "trip_id")
        .unionByName(read_export("positions", INPUT_TABLES["landing_positions"], "key"))
        .groupBy("ingest_date", "name")
        .agg(
            count("*").alias("records"),
            count_distinct("trip_id").alias("trip_count"),
            count_distinct("vehicle_id").alias("vehicle_count"),
        )
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages from gaps in the topic's offsets."""
    return topic_audit.find_offset_gaps(Inputs(spark, data_dir)["position_messages"])


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and out of order each vehicle's reports arrive."""
    return topic_audit.compute_lateness_profile(
        Inputs(spark, data_dir)["position_messages"]
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types that trackers send, including those not in the landing schema."""
    return topic_audit.detect_schema_drift(Inputs(spark, data_dir)["position_messages"])


def cloud_lake_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing positions to each of the lake's three layers, and verify what is read back.

    Uses cloud storage if ``STORAGE_ACCOUNT_NAME`` is set. Otherwise this is a dry run on a
    temporary lake, as indicated by the ``scheme`` column.
    """
    account, container = map(
        os.environ.get, ("STORAGE_ACCOUNT_NAME", "STORAGE_CONTAINER")
    )
    configure_azure_auth(spark)
    lake = Lake.in_azure(account, container) if account else Lake.temporary(spark)
    return connectivity.check_layers(lake, Inputs(spark, data_dir)["landing_positions"])
