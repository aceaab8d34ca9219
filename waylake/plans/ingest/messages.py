"""Position event serialization: the key is the trip ID and the value is a UTF-8 JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    from_json,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from waylake.functions.geo import POSITION
from waylake.functions.text import null_if_empty
from waylake.operators.frames import with_pushdown_barrier
from waylake.schemas import EVENT_FIELDS, LANDING_COLUMNS, build_string_schema

_CORRUPT_RECORD_COLUMN = "_unread"


def decode_payload() -> Column:
    """Decode the message value as a string, or return null if it is not valid UTF-8."""
    return try_validate_utf8(col("value").cast("string"))


def with_event(messages: DataFrame) -> DataFrame:
    """Add an ``event`` struct with the six fields as strings, null unless the value is a JSON object."""
    schema = build_string_schema((*EVENT_FIELDS, _CORRUPT_RECORD_COLUMN))
    parsed = from_json(
        decode_payload(), schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )
    event = col("event")
    return with_pushdown_barrier(messages, event=parsed).withColumn(
        "event", when(event[_CORRUPT_RECORD_COLUMN].isNull(), event)
    )


def parse_messages(messages: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Parse each message into a landing row plus ``extra_cols``. Supports batch and streaming.

    No rows are dropped: an unparseable value produces a row with its key and null event fields.
    """
    fields = {name: col("event")[name] for name in EVENT_FIELDS}
    fields["vehicle_id"] = null_if_empty(fields["vehicle_id"])
    fields["key"] = make_valid_utf8(col("key").cast("string"))
    return (
        with_event(messages).withColumns(fields).select(*LANDING_COLUMNS, *extra_cols)
    )


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize ``trip_id`` and the six event fields into binary ``key`` and ``value`` columns."""
    payload = to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events.select(
        col("trip_id").cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Deserialize the output of ``encode_messages``. Coordinates must be JSON numbers."""
    fields = (
        f"{name} {'double' if name in POSITION else 'string'}" for name in EVENT_FIELDS
    )
    decoded = with_pushdown_barrier(
        messages, event=from_json(decode_payload(), ", ".join(fields))
    )
    return decoded.select(col("key").cast("string"), "event.*")


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return empty, malformed or incomplete messages, with diagnostic columns added."""
    field_paths = {"key": "key", **{name: f"event.{name}" for name in EVENT_FIELDS}}
    missing_fields = (
        expr(f"if(octet_length({path}) > 0, NULL, '{name}')")
        for name, path in field_paths.items()
    )
    reason = (
        when(col("value_bytes") == 0, "empty")
        .when(col("event").isNull(), "malformed")
        .when(col("lacking") != "", "incomplete")
    )
    return (
        with_event(messages)
        .withColumns(
            {"value_bytes": value_bytes(), "lacking": concat_ws(",", *missing_fields)}
        )
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .selectExpr(
            *messages.columns,
            "reason",
            "if(reason = 'incomplete', lacking, NULL) AS missing_fields",
            "value_bytes",
        )
    )


def value_bytes() -> Column:
    """Return the size of the message value in bytes, or 0 if it is null."""
    return coalesce(octet_length("value"), lit(0)).cast("long")
