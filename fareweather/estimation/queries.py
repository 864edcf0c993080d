"""Model entry points. ``data_dir`` is a warehouse or a folder of raw tables cleaned on read."""

from pyspark.sql import DataFrame, SparkSession

from fareweather.estimation import (
    causal,
    demand,
    duration,
    effects,
    importance,
    regimes,
)
from fareweather.plans.layers import open_layers
from fareweather.plans.staging import get_latest_records
from fareweather.schemas import COORDINATES, ROUTE_COLUMNS


def duration_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress duration on weather for each pickup district to compare weather sensitivity."""
    return effects.fit_district_models(
        open_layers(spark, data_dir).joined("pickup_community_area")
    )


def robust_duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rain, snow, wind and temperature effects on duration, controlling for distance."""
    return effects.estimate_robust_factors(open_layers(spark, data_dir).joined())


def route_adjusted_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a slowdown factor for each day, adjusted for route mix."""
    return effects.estimate_day_factors(
        open_layers(spark, data_dir).trips(*ROUTE_COLUMNS)
    )


def bootstrap_wet_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wet-day delay and its uncertainty for each pickup district."""
    layers = open_layers(spark, data_dir)
    return effects.estimate_wet_day_delays(
        layers.trips("pickup_community_area"), layers.weather()
    )


def duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for held-out days."""
    layers = open_layers(spark, data_dir)
    return duration.predict_held_out_days(
        layers.trips(*ROUTE_COLUMNS, *COORDINATES), layers.weather()
    )


def missing_duration_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute durations for trips that cleaning drops because they have none."""
    layers = open_layers(spark, data_dir)
    latest = get_latest_records(layers.bronze("bronze_trips"))
    return duration.impute_missing_durations(latest, layers.weather())


def area_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily trip counts per pickup district for a held-out month."""
    layers = open_layers(spark, data_dir)
    return demand.forecast_demand(
        layers.trips("pickup_community_area"), layers.weather()
    )


def weather_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster days into five weather regimes and report each day's mean trip duration."""
    layers = open_layers(spark, data_dir)
    return regimes.cluster_weather_regimes(layers.trips(), layers.weather())


def weather_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather measures by how much they improve a distance, location and time baseline."""
    layers = open_layers(spark, data_dir)
    return importance.rank_weather_measures(
        layers.trips(*ROUTE_COLUMNS, *COORDINATES), layers.weather()
    )


def causal_rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the causal effect of rain on duration, in minutes, by pickup district and hour."""
    layers = open_layers(spark, data_dir)
    return causal.estimate_rain_effects(
        layers.trips(*ROUTE_COLUMNS, *COORDINATES), layers.weather()
    )
