"""Live tables of trip events, which late-arriving reports may insert, update or retract.

Each table keeps compacted state per trip, with times stored as microseconds since year 1.
"""

import functools
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit

from waylake.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    from_micros,
    seconds,
    to_micros,
)
from waylake.functions.geo import EARTH_RADIUS_KM, END, has_valid_coordinates
from waylake.plans.ingest.messages import parse_messages
from waylake.plans.ingest.validation import (
    validate_rows,
    get_valid_messages,
    get_valid_reports,
)
from waylake.schemas import ARRIVAL_ORDER
from waylake.scratch import materialize
from waylake.streaming.live_table import LiveTable
from waylake.streaming.trip_memory import accumulate_trip_state


class _Fix(NamedTuple):
    progress_pct: int
    time: int
    latitude: float
    longitude: float
    vehicle_id: str
    to_province: str


def _deduplicate_fixes(fixes: list[_Fix]) -> list[_Fix]:
    return list({fix[:2]: fix for fix in sorted(fixes, reverse=True)}.values())


class ProvinceCrossings(LiveTable):
    """Position fixes whose province differs from that of the trip's previous fix.

    A late report may fall between any two fixes, so all of a trip's fixes are kept in state,
    deduplicated to at most one per second and progress value regardless of report volume.
    """

    schema = """trip_id string, progress_pct int, event_time timestamp_ntz, vehicle_id string,
        from_province string, to_province string"""
    key = ("trip_id",)
    sources = ("landing_positions",)
    needs_geocoder = True

    def prepare(self, landing: DataFrame) -> DataFrame:
        reports = self.geocoder.locate(
            get_valid_reports(landing), to_province="province"
        )
        reports = reports.withColumn("time", to_micros("event_time"))
        return accumulate_trip_state(reports, _Fix, _deduplicate_fixes)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        trip_window = Window.partitionBy("trip_id").orderBy("progress_pct", "time")
        entries = materialize(
            batch.withColumn("from_province", lag("to_province").over(trip_window))
            .where("from_province IS DISTINCT FROM to_province")
            .withColumn("event_time", from_micros("time"))
        )
        self.table.replace(
            batch_id, entries, entries.where("from_province IS NOT NULL")
        )


class _Session(NamedTuple):
    """A run of messages with no inactivity gap, stored as its start time and last message."""

    first: int
    last: int
    topic_partition: int
    msg_offset: int
    vehicle_id: str
    max_pct: int


def _merge_sessions(spells: list[_Session], patience_s: int) -> list[_Session]:
    merged = []
    for session in sorted(spells):
        if merged and session.first - merged[-1].last <= patience_s * MICROS_PER_SECOND:
            previous = merged.pop()
            latest = max(previous, session, key=lambda s: s[1:])
            session = latest._replace(
                first=previous.first, max_pct=max(previous[-1], session[-1])
            )
        merged.append(session)
    return merged


class SilenceAlerts(LiveTable):
    """Gaps of over ten minutes in an unfinished trip's messages, and when the trip resumed.

    The current time is the latest broker time of any message, valid or not. The table also stores
    each trip's last message, which becomes an open alert once the inactivity timeout is exceeded.
    """

    schema = """trip_id string, silent_from timestamp_ntz, vehicle_id string, max_pct int,
        resumed_at timestamp_ntz"""
    key = ("trip_id",)
    patience_s = 10 * MINUTE

    def prepare(self, messages: DataFrame) -> DataFrame:
        rows = validate_rows(parse_messages(messages, *ARRIVAL_ORDER)).dropna(
            subset=ARRIVAL_ORDER
        )
        sessions = rows.withColumns(
            {
                # Invalid messages only advance the broker time, so group them under a sentinel id
                # that no real trip can have.
                "trip_id": expr("if(reason IS NULL, key, '')"),
                "first": to_micros("broker_time"),
                "last": to_micros("broker_time"),
                "vehicle_id": coalesce("vehicle_id", lit("")),
                "max_pct": expr("if(reason IS NULL, progress_pct, 100)"),
            }
        )
        compact = functools.partial(_merge_sessions, patience_s=self.patience_s)
        return accumulate_trip_state(sessions, _Session, compact)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        trip_window = Window.partitionBy("trip_id").orderBy("first")
        gap_columns = {
            "silent_from": from_micros("last"),
            "max_pct": F.max("max_pct").over(trip_window),
            "resumed_at": from_micros(lead("first").over(trip_window)),
        }
        unfinished_or_last = "max_pct < 100 OR resumed_at IS NULL"
        self.table.write(
            batch_id, batch.withColumns(gap_columns).where(unfinished_or_last)
        )

    def read(self) -> DataFrame:
        gaps = self.table.read()
        now = gaps.agg(F.max("silent_from")).scalar()
        duration = coalesce("resumed_at", now) - col("silent_from")
        return gaps.where(
            (col("max_pct") < 100) & (duration > seconds(self.patience_s))
        )


class _TripEvent(NamedTuple):
    """A position report or, if progress is negative, the trip request's time and destination."""

    time: int
    progress_pct: int
    broker_time: int
    topic_partition: int
    msg_offset: int
    vehicle_id: str
    latitude: float
    longitude: float


def _is_within_radius(a: _TripEvent, b: _TripEvent, radius_km: float) -> bool:
    lat_a, lat_b, delta_lon = map(
        math.radians, (a.latitude, b.latitude, a.longitude - b.longitude)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    haversine = math.sin((lat_a - lat_b) / 2) ** 2 + lon_term
    return haversine <= math.sin(radius_km / EARTH_RADIUS_KM / 2) ** 2


def _prune_arrival_candidates(
    seen: list[_TripEvent], radius_km: float, max_elapsed_s: int
) -> list[_TripEvent]:
    """Return the request and its earliest match, or all distinct reports if there is no request."""
    request = min(seen, key=lambda event: event.progress_pct)
    if request.progress_pct >= 0:
        return list({(*e[:2], *e[-2:]): e for e in sorted(seen, reverse=True)}.values())
    matches = [
        report
        for report in seen
        if report.progress_pct >= 0
        and 0 <= report.time - request.time <= max_elapsed_s * MICROS_PER_SECOND
        and _is_within_radius(report, request, radius_km)
    ]
    return [request, min(matches)] if matches else [request]


class DestinationArrivals(LiveTable):
    """The first report of each requested trip within ``radius_km`` of its destination.

    Spark's stream-stream join would keep every position in state indefinitely, since either side
    can be arbitrarily late. Here positions are buffered only until the trip's request arrives.
    """

    schema = """trip_id string, vehicle_id string, reached_at timestamp_ntz, progress_pct int,
        elapsed_s bigint"""
    key = ("trip_id",)
    sources = ("trips", "position_messages")
    radius_km = 0.5
    max_elapsed_s = DAY

    def prepare(self, trips: DataFrame, messages: DataFrame) -> DataFrame:
        requests = trips.where(has_valid_coordinates(END)).selectExpr(
            "trip_id",
            "requested_at AS event_time",
            "-1 AS progress_pct",
            "end_lat AS latitude",
            "end_lon AS longitude",
        )
        events = (
            requests.unionByName(get_valid_messages(messages), allowMissingColumns=True)
            .withColumns(
                {
                    "time": to_micros("event_time"),
                    "broker_time": to_micros("broker_time"),
                }
            )
            .fillna({"vehicle_id": "", **dict.fromkeys(ARRIVAL_ORDER, -1)})
        )
        compact = functools.partial(
            _prune_arrival_candidates,
            radius_km=self.radius_km,
            max_elapsed_s=self.max_elapsed_s,
        )
        return accumulate_trip_state(events, _TripEvent, compact)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        request_time = F.max(expr("if(progress_pct < 0, time, NULL)"))
        arrivals = (
            batch.withColumn(
                "requested", request_time.over(Window.partitionBy("trip_id"))
            )
            .where("progress_pct >= 0 AND requested IS NOT NULL")
            .withColumn("reached_at", from_micros("time"))
            .withColumn(
                "elapsed_s", expr(f"(time - requested) DIV {MICROS_PER_SECOND}")
            )
        )
        self.table.write(batch_id, arrivals)
