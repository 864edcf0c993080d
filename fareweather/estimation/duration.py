"""Predict trip durations for held-out days and impute missing metered durations."""

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, exp, greatest, isnull, lit, log, when

from fareweather.estimation import features
from fareweather.estimation.additive import AdditiveModel
from fareweather.estimation.features import Features, PlausibleRanges
from fareweather.functions.numeric import clamp
from fareweather.functions.trips import elapsed_minutes, is_valid
from fareweather.sources.scratch import keeps_only_result, materialize

# Trips with an absolute log residual above this threshold are progressively downweighted.
_HUBER_THRESHOLD = 0.4
_FALLBACK_MINUTES = 15.0
_MAX_ELAPSED_MINUTES = 180
_DECIMALS = 3


def trip_features(plausible: PlausibleRanges) -> Features:
    """Return the non-weather trip features: distance, location and time of week."""
    return (
        features.distance(plausible)
        | features.location_features()
        | features.time_of_week_features()
    )


def _weather_features(plausible: PlausibleRanges) -> Features:
    return (
        features.rain_features(plausible)
        | features.snow_features(plausible)
        | features.wind_and_temperature_features(plausible)
    )


def log_minutes() -> Column:
    """Return the duration models' target. The log makes multiplicative delays additive."""
    return log(col("trip_seconds") / 60).alias("log_minutes")


def huber_weight(model: AdditiveModel) -> Column:
    """Return each trip's Huber weight under ``model``: small for meter errors, but never zero."""
    return _HUBER_THRESHOLD / greatest(
        F.abs(model.residual("log_minutes")), lit(_HUBER_THRESHOLD)
    )


def fit_duration_model(train_df: DataFrame, feature_set: Features) -> AdditiveModel:
    """Fit ``log_minutes`` in two backfitting passes; the second downweights likely meter errors."""
    initial_model = AdditiveModel.untrained(
        feature_set, log_minutes=math.log(_FALLBACK_MINUTES)
    )
    unweighted_model = initial_model.improved(train_df)
    return unweighted_model.improved(train_df, huber_weight(unweighted_model))


def _predict_minutes(model: AdditiveModel) -> Column:
    """Return the rounded prediction in minutes, clamped only to keep it finite and positive."""
    minutes = F.round(exp(model.prediction("log_minutes")), _DECIMALS)
    return clamp(minutes, 10**-_DECIMALS, sys.float_info.max)


@keeps_only_result
def predict_held_out_days(
    trips: DataFrame,
    weather: DataFrame,
    every: int = 5,
    plausible: PlausibleRanges = PlausibleRanges(),
) -> DataFrame:
    """Predict durations for days of the month divisible by ``every``, training on the rest."""
    feature_set = trip_features(plausible) | _weather_features(plausible)
    is_held_out = (dayofmonth("trip_date") % every).eqNullSafe(0)
    features_df = materialize(
        features.with_weather(trips, weather).select(
            "unique_key",
            "trip_date",
            "trip_seconds",
            log_minutes(),
            *feature_set.columns(),
        )
    )
    model = fit_duration_model(features_df.filter(~is_held_out), feature_set)
    return model.with_effects(features_df.filter(is_held_out)).select(
        "unique_key",
        "trip_date",
        (col("trip_seconds") / 60).alias("actual_minutes"),
        _predict_minutes(model).alias("predicted_minutes"),
    )


@keeps_only_result
def impute_missing_durations(
    latest: DataFrame,
    weather: DataFrame,
    plausible: PlausibleRanges = PlausibleRanges(),
) -> DataFrame:
    """Impute the duration of each trip whose latest record has none, training on valid trips.

    ``clock_minutes``, the elapsed time, is not a model feature, so it can validate the estimates.
    """
    feature_set = (
        trip_features(plausible)
        | features.fare(plausible)
        | _weather_features(plausible)
    )
    elapsed = elapsed_minutes()
    features_df = materialize(
        features.with_weather(latest, weather).select(
            "unique_key",
            "trip_date",
            when(elapsed.between(0, _MAX_ELAPSED_MINUTES), elapsed).alias(
                "clock_minutes"
            ),
            is_valid().alias("valid"),
            log_minutes(),
            *feature_set.columns(),
        )
    )
    model = fit_duration_model(features_df.filter("valid"), feature_set)
    return model.with_effects(features_df.filter(isnull("log_minutes"))).select(
        "unique_key",
        "trip_date",
        "clock_minutes",
        _predict_minutes(model).alias("estimated_minutes"),
    )
