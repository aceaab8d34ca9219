"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

Most of Spark's date functions convert through the session time zone, which shifts timestamps that
fall into a daylight-saving gap. Interval arithmetic avoids that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    expr,
    floor,
    hour,
    substring_index,
    weekday,
    when,
)

from waylake.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TRACKER_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(_TRACKER_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds, for timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL '{count}' SECOND")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("long")


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor((as_column(end) - as_column(start)).cast("decimal(20,6)") * 1000).cast(
        "long"
    )


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert to microseconds since year 1, which unlike pandas timestamps cover every year."""
    elapsed_s = (as_column(timestamp) - timestamp_literal(datetime.min)).cast(
        "decimal(20,6)"
    )
    return (elapsed_s * MICROS_PER_SECOND).cast("long")


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since year 1 to a timestamp. Inverse of ``to_micros``."""
    return timestamp_literal(datetime.min) + as_column(micros) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def time_bucket(timestamp: ColumnOrName, bucket_size_s: int) -> Column:
    """Return the index of the timestamp's ``bucket_size_s``-second bucket, counted from year 1."""
    return floor(
        seconds_between(timestamp_literal(datetime.min), timestamp) / bucket_size_s
    )


def time_bucket_start(bucket: ColumnOrName, bucket_size_s: int) -> Column:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return timestamp_literal(datetime.min) + as_column(bucket) * seconds(bucket_size_s)


def floor_time(timestamp: ColumnOrName, bucket_size_s: int) -> Column:
    """Round a timestamp down to the start of its ``bucket_size_s``-second bucket."""
    return time_bucket_start(time_bucket(timestamp, bucket_size_s), bucket_size_s)


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return date_sub(as_column(timestamp).cast("date"), weekday(timestamp))


def is_rush_hour(timestamp: ColumnOrName) -> Column:
    """Return whether the timestamp is on a weekday between 07:00 and 09:00 or 17:00 and 19:00."""
    return (day_of_week(timestamp) <= 5) & hour(timestamp).isin(7, 8, 17, 18)
