"""Models for trip duration, remaining time and the risk that a trip never reports an arrival."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    hour,
    isnull,
    lit,
    log,
    log1p,
    percentile_approx,
    pmod,
    xxhash64,
)

from waylake.functions.clock import (
    day_of_week,
    is_rush_hour,
    timestamp_literal,
    seconds_between,
)
from waylake.operators.regression import (
    clip,
    fit_logistic,
    fit_robust,
    group_effects,
    one_hot,
)
from waylake.operators.skew import skew_join
from waylake.plans.roads.routes import length_km
from waylake.plans.trips.adherence import get_trip_durations
from waylake.plans.trips.tracks import Tracks, compute_trip_extents
from waylake.schemas import FIX_KEY
from waylake.scratch import materialize

# Number of feature hashing buckets for vehicle models, so unseen models need no special handling.
_MODEL_HASH_BUCKETS = 128

# Fallbacks for the length of an unknown route, and for the duration when there is no training data.
_TYPICAL_DISTANCE_KM = 25.0
_TYPICAL_DURATION_S = 1800.0

# Log-ratio residuals beyond this threshold are treated as outliers (e.g. a long stop), not noise.
_NOISE = 0.1


def build_booking_facts(
    trips: DataFrame, vehicles: DataFrame, routes: DataFrame
) -> DataFrame:
    """Materialize the attributes known at booking: time, vehicle, model and usable route."""
    route_plans = routes.select(
        "route_id", "planned_seconds", length_km().alias("length_km")
    )
    return materialize(
        trips.select("trip_id", "vehicle_id", "route_id", "requested_at")
        .distinct()
        .join(vehicles.select("vehicle_id", "model"), "vehicle_id", "left")
        .join(route_plans, "route_id", "left")
    )


def _is_weekend() -> Column:
    return day_of_week("requested_at") > 5


def _booking_features(*extra_features: Column) -> Column:
    """Build the shared booking feature array, followed by the arrays in ``extra_features``."""
    flags = (
        is_rush_hour("requested_at"),
        _is_weekend(),
        ~hour("requested_at").between(6, 19),
    )
    log_length = log1p(coalesce("length_km", lit(_TYPICAL_DISTANCE_KM)))
    model_one_hot = one_hot(
        pmod(xxhash64("model"), lit(_MODEL_HASH_BUCKETS)), _MODEL_HASH_BUCKETS
    )
    return concat(
        array(*(flag.cast("double") for flag in flags), log_length),
        model_one_hot,
        *extra_features
    )


def _score_with_vehicle_effect(
    df: DataFrame, score: Column, effects: DataFrame
) -> DataFrame:
    df = skew_join(df, effects, "vehicle_id", "left")
    return df.withColumn("score", score + coalesce("effect", lit(0.0)))


@dataclass(frozen=True, eq=False)
class DurationModel:
    """Regression of log(actual / planned duration) on time of week, route, model and vehicle."""

    overrun: Column
    vehicle_effects: DataFrame

    @classmethod
    def fit(cls, bookings: DataFrame, durations: DataFrame) -> "DurationModel":
        """Fit on ``build_booking_facts`` rows with a plan and a match in ``get_trip_durations``."""
        train_df = materialize(
            bookings.where("planned_seconds > 0").join(durations, "trip_id")
        )
        hour_of_week = one_hot(
            hour("requested_at") + 24 * _is_weekend().cast("int"), 48
        )
        features = _booking_features(hour_of_week, array(log("planned_seconds")))
        log_ratio = clip(log("duration_s") - log("planned_seconds"), 3.0)
        fitted = fit_robust(train_df, features, log_ratio, _NOISE)
        residual = clip(log_ratio - fitted, 2 * _NOISE)
        return cls(
            fitted, group_effects(train_df, "vehicle_id", residual, lit(1), prior=3)
        )

    def predict(self, bookings: DataFrame) -> DataFrame:
        """Return ``trip_id``, ``planned_seconds`` and ``predicted_seconds`` per planned booking."""
        planned = bookings.where("planned_seconds > 0")
        scored = _score_with_vehicle_effect(planned, self.overrun, self.vehicle_effects)
        predicted = col("planned_seconds") * exp(clip(col("score"), 3.0))
        return scored.select(
            "trip_id", "planned_seconds", predicted.alias("predicted_seconds")
        )


def predict_durations(
    bookings: DataFrame, extents: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on trips requested before ``cutoff`` and predict durations for the rest."""
    is_train = col("requested_at") < timestamp_literal(cutoff)
    model = DurationModel.fit(bookings.where(is_train), get_trip_durations(extents))
    return model.predict(bookings.where(~is_train))


def predict_unfinished(
    bookings: DataFrame, extents: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the non-arrival ``risk`` and true label for trips requested at or after ``cutoff``."""
    labels = extents.selectExpr("trip_id", "arrived_at IS NULL AS unfinished")
    labeled = materialize(bookings.join(labels, "trip_id"))
    is_train = col("requested_at") < timestamp_literal(cutoff)
    log_odds = fit_logistic(
        labeled.where(is_train), _booking_features(), col("unfinished")
    )

    risk = 1 / (1 + exp(-col("score")))
    residual = col("unfinished").cast("double") - risk
    train_df = labeled.where(is_train).withColumn("score", log_odds)
    effects = group_effects(
        train_df, "vehicle_id", residual, risk * (1 - risk), prior=10
    )
    test_df = _score_with_vehicle_effect(labeled.where(~is_train), log_odds, effects)
    return test_df.select("trip_id", "unfinished", risk.alias("risk"))


def predict_remaining_times(
    tracks: Tracks, bookings: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict remaining seconds at each pre-arrival fix of trips started at or after ``cutoff``.

    The baseline is the predicted duration scaled by the fraction of the trip remaining. A second
    model corrects it using the pace so far, based on how strongly pace persisted in training trips.
    """
    tracks = tracks.stored()
    extents = materialize(
        compute_trip_extents(tracks.fixes).select("trip_id", "started_at", "arrived_at")
    )
    is_train = col("started_at") < timestamp_literal(cutoff)
    durations = get_trip_durations(extents.where(is_train))
    median_s = (
        durations.agg(percentile_approx("duration_s", 0.5)).first()[0]
        or _TYPICAL_DURATION_S
    )
    predicted_durations = DurationModel.fit(bookings, durations).predict(bookings)
    fixes = (
        tracks.fixes.where("progress_pct < 100")
        .join(
            materialize(extents.join(predicted_durations, "trip_id", "left")), "trip_id"
        )
        .withColumn("elapsed_s", seconds_between("started_at", "event_time"))
    )

    progress = col("progress_pct") / 100
    total_s = coalesce("predicted_seconds", lit(median_s))
    baseline_s = total_s * (1 - progress)
    pace = clip(log((col("elapsed_s") + 30) / (total_s * progress + 30)), 3.0)
    clipped_pace = clip(pace, 0.5)
    is_unplanned = isnull("predicted_seconds").cast("double")
    features = array(
        progress,
        progress * progress,
        pace,
        clipped_pace,
        clipped_pace * progress,
        is_unplanned,
        is_unplanned * pace,
    )
    remaining_s = seconds_between("event_time", "arrived_at")
    train_df = fixes.join(durations, "trip_id", "left_semi").where(remaining_s > 0)
    log_residual = clip(log(remaining_s) - log(baseline_s), 3.0)
    correction = fit_robust(train_df, features, log_residual, _NOISE, passes=2)
    predicted = baseline_s * exp(clip(correction, 3.0))
    return fixes.where(~is_train).select(
        *FIX_KEY, "elapsed_s", predicted.alias("predicted_remaining_s")
    )
