"""Validate landing rows and deduplicate them into position fixes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from waylake.functions.clock import parse_time
from waylake.functions.text import to_number, to_percent
from waylake.operators.frames import min_row_per_key, with_pushdown_barrier
from waylake.plans.ingest.messages import parse_messages
from waylake.schemas import ARRIVAL_ORDER, EVENT_FIELDS, FIX_COLUMNS, FIX_KEY
from waylake.sources.inputs import Inputs

# Rejection reasons and their SQL conditions. The first matching rule is reported.
REJECTION_RULES = {
    "no_trip": "key IS NULL OR key = ''",
    "unparsed": f"coalesce({', '.join(EVENT_FIELDS)}) IS NULL",
    "no_vehicle": "vehicle_id IS NULL OR vehicle_id = ''",
    "bad_coordinate": "lat IS NULL OR lon IS NULL",
    "out_of_range": "abs(lat) > 90 OR abs(lon) > 180",
    "zero_position": "lat = 0 AND lon = 0",
    "bad_time": "event_time IS NULL",
    "bad_progress": "progress_pct IS NULL",
}


def validate_rows(landing: DataFrame) -> DataFrame:
    """Add typed ``lat``, ``lon``, ``event_time`` and ``progress_pct``, and a rejection ``reason``.

    ``reason`` is null for valid rows.
    """
    typed_df = with_pushdown_barrier(
        landing,
        lat=to_number("latitude"),
        lon=to_number("longitude"),
        event_time=parse_time("data_timestamp"),
        progress_pct=to_percent("progress"),
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
    )
    return typed_df.withColumn("reason", expr(f"CASE {when_clauses} END"))


def get_valid_reports(landing: DataFrame, *extra_cols: str) -> DataFrame:
    """Return valid rows with ``FIX_COLUMNS`` and ``extra_cols``. Duplicates are retained."""
    return (
        validate_rows(landing)
        .where("reason IS NULL")
        .withColumns(
            {"trip_id": col("key"), "latitude": col("lat"), "longitude": col("lon")}
        )
        .select(*FIX_COLUMNS, *extra_cols)
    )


def get_valid_messages(messages: DataFrame) -> DataFrame:
    """Return valid messages as typed rows, with their ``ARRIVAL_ORDER`` columns."""
    return get_valid_reports(parse_messages(messages, *ARRIVAL_ORDER), *ARRIVAL_ORDER)


def union_valid_reports(landing: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the valid reports from the landing table and the topic, including duplicates."""
    return get_valid_reports(landing.unionByName(parse_messages(messages)))


def get_rejected_rows(landing: DataFrame) -> DataFrame:
    """Return invalid rows unchanged, with their rejection ``reason``."""
    return (
        validate_rows(landing)
        .where("reason IS NOT NULL")
        .select(*landing.columns, "reason")
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports to one fix per trip, progress and event time.

    Keeps the row with the lowest latitude, then longitude, vehicle and model (nulls last), so the
    result does not depend on arrival order or batching. Extra columns come from the selected row.
    """
    extra_cols = [name for name in reports.columns if name not in FIX_COLUMNS]
    order_cols = [
        "latitude",
        "longitude",
        "vehicle_id",
        "no_model",
        "model",
        *extra_cols,
    ]
    flagged_df = reports.withColumn("no_model", isnull("model"))
    return min_row_per_key(flagged_df, FIX_KEY, order_cols).select(*reports.columns)


def extract_fixes(landing: DataFrame) -> DataFrame:
    """Convert landing rows into validated, typed and deduplicated fixes."""
    return deduplicate_reports(get_valid_reports(landing))


def load_fixes(inputs: Inputs) -> DataFrame:
    """Load fixes from the ``landing_positions`` input table."""
    return extract_fixes(inputs["landing_positions"])
