"""Forecast daily trip counts per district from calendar and weather features."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, when, zeroifnull

from fareweather.estimation import features
from fareweather.estimation.additive import AdditiveModel
from fareweather.estimation.features import PlausibleRanges
from fareweather.functions.days import DayRange
from fareweather.plans.marts import aggregate_daily_totals
from fareweather.sources.scratch import materialize

TRAINING_DAYS = DayRange(date(2023, 6, 1), date(2023, 10, 31))
FORECAST_DAYS = DayRange.of_month(2023, 11)

_AREA = "pickup_community_area"
# Trip count at which a district's weekly seasonality gets the same weight as the city's.
_SEASONALITY_PRIOR_TRIPS = 500.0


def forecast_demand(
    trips: DataFrame,
    weather: DataFrame,
    training: DayRange = TRAINING_DAYS,
    horizon: DayRange = FORECAST_DAYS,
    plausible: PlausibleRanges = PlausibleRanges(),
) -> DataFrame:
    """Return actual trips, the training mean and the forecast per district and day of ``horizon``.

    The forecast is the product of the district's mean, a citywide demand factor for the weekday
    and weather, and a district-specific weekday adjustment. Small districts are shrunk toward the
    citywide pattern to avoid overfitting.
    """
    day = col("trip_date")
    is_training = training.holds_day(day)
    counts = materialize(
        aggregate_daily_totals(trips.filter(isnotnull(_AREA)), _AREA)
        .filter(is_training | horizon.holds_day(day))
        .select(_AREA, "trip_date", "trips")
    )
    date_range = DayRange(
        min(training.first, horizon.first), max(training.last, horizon.last)
    )
    city_factors = _forecast_city_factors(
        counts, weather, training, date_range, plausible
    )
    district_days = (
        counts.filter(is_training)
        .groupBy(_AREA)
        .agg((F.sum("trips") / training.day_count).alias("baseline_trips"))
        .withColumn("trip_date", date_range.each_day())
        .join(counts, [_AREA, "trip_date"], "left")
        .join(city_factors, "trip_date")
        .fillna(0, "trips")
    )
    weekday_window = Window.partitionBy(_AREA, F.weekday(day))
    expected = col("baseline_trips") * col("factor")
    observed_total, expected_total = (
        F.sum(when(is_training, trip_count).otherwise(0)).over(weekday_window)
        + _SEASONALITY_PRIOR_TRIPS
        for trip_count in (col("trips"), expected)
    )
    return district_days.select(
        _AREA,
        "trip_date",
        col("trips").alias("actual_trips"),
        "baseline_trips",
        F.round(expected * observed_total / expected_total, 4).alias("predicted_trips"),
    ).filter(horizon.holds_day(day))


def _forecast_city_factors(
    counts: DataFrame,
    weather: DataFrame,
    training: DayRange,
    date_range: DayRange,
    plausible: PlausibleRanges,
) -> DataFrame:
    """Forecast daily citywide demand as a ``factor`` relative to the training mean."""
    weekday = features.categorical_features("weekday", F.weekday("trip_date"), 7)
    feature_set = (
        weekday | features.rain_features(plausible) | features.snow_features(plausible)
    )
    is_training = training.holds_day(col("trip_date"))
    totals = (
        counts.filter(is_training)
        .groupBy("trip_date")
        .agg(F.sum("trips").alias("trips"))
    )
    mean = (totals.agg(F.sum("trips")).first()[0] or 1) / training.day_count

    features_df = materialize(
        counts.sparkSession.range(1)
        .select(date_range.each_day().alias("trip_date"))
        .join(totals, "trip_date", "left")
        .join(features.aggregate_daily_weather(weather), "trip_date", "left")
        .select(
            "trip_date",
            (zeroifnull("trips") / mean).alias("busyness"),
            *feature_set.columns()
        )
    )
    model = AdditiveModel.untrained(feature_set, busyness=0.0).improved(
        features_df.filter(is_training)
    )
    factor = greatest(model.prediction("busyness"), lit(0.0))
    return features_df.select("trip_date", factor.alias("factor"))
