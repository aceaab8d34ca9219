"""Topic audits for message loss, late arrivals and payload schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, try_parse_json

from waylake.functions.clock import millis_between
from waylake.operators.frames import with_pushdown_barrier
from waylake.operators.ordering import Ordering, sample_for_boundaries
from waylake.operators.quantiles import ranked_values, value_at_rank
from waylake.plans.ingest.messages import decode_payload
from waylake.plans.ingest.validation import get_valid_messages
from waylake.schemas import ARRIVAL_ORDER, EVENT_FIELDS

LATE_THRESHOLD_MS = 600_000


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between consecutive messages in a partition."""
    offsets = messages.select(*ARRIVAL_ORDER)
    ordering = Ordering.of(offsets, ["topic_partition"], ["msg_offset"])
    return (
        ordering.lag(offsets, before_offset="msg_offset", before_time="broker_time")
        .where("msg_offset - before_offset > 1")
        .selectExpr(
            "topic_partition",
            "before_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - before_offset - 1 AS lost",
            "before_time",
            "broker_time AS after_time",
        )
    )


def compute_lateness_profile(
    messages: DataFrame, threshold_ms: int = LATE_THRESHOLD_MS
) -> DataFrame:
    """Compute arrival lag statistics and out-of-order counts for each vehicle's valid messages.

    A negative lag means that the tracker's clock runs ahead. A message is out of order if another
    message from the same trip with higher progress arrived before it.
    """
    ordering = Ordering.from_sample(
        get_valid_messages(sample_for_boundaries(messages)), ["trip_id"], ARRIVAL_ORDER
    )
    reports = get_valid_messages(messages).select(
        "trip_id",
        "vehicle_id",
        "progress_pct",
        *ARRIVAL_ORDER,
        millis_between("event_time", "broker_time").alias("lag_ms"),
    )
    reports = ordering.max_before(reports, furthest_pct="progress_pct")
    out_of_order_count = expr("count_if(furthest_pct > progress_pct) AS overtaken")
    return (
        ranked_values(reports, ["vehicle_id"], "lag_ms", out_of_order_count)
        .groupBy("vehicle_id")
        .agg(
            F.sum("copies").alias("messages"),
            expr(f"sum(if(lag_ms > {threshold_ms}, copies, 0)) AS late"),
            expr("sum(if(lag_ms < 0, copies, 0)) AS ahead"),
            F.sum("overtaken").alias("out_of_order"),
            value_at_rank("lag_ms", expr("ceil(group_size / 2)")).alias(
                "median_lag_ms"
            ),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Return one row per observed top-level field and JSON type, flagging landing schema fields."""
    fields = try_parse_json(decode_payload()).try_cast("map<string, variant>")
    json_type = expr("""CASE left(schema_of_variant(content), 4)
               WHEN 'STRI' THEN 'string'
               WHEN 'BOOL' THEN 'boolean'
               WHEN 'VOID' THEN 'null'
               WHEN 'OBJE' THEN 'object'
               WHEN 'ARRA' THEN 'array'
               ELSE 'number'
           END""")
    return (
        with_pushdown_barrier(messages, fields=fields)
        .select("broker_time", explode("fields").alias("field_name", "content"))
        .groupBy("field_name", json_type.alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("declared", col("field_name").isin(*EVENT_FIELDS))
    )
