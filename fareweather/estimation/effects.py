"""Estimate weather effects on trip duration and their uncertainty."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    map_from_arrays,
    sqrt,
)

from fareweather.functions.numeric import is_finite
from fareweather.functions.trips import has_route
from fareweather.operators.bootstrap import bootstrap_means
from fareweather.operators.huber import fit_huber
from fareweather.operators.least_squares import least_squares
from fareweather.operators.two_way import fit_day_effects
from fareweather.plans.marts import aggregate_daily_totals_with_weather
from fareweather.reports.measures import is_wet
from fareweather.schemas import ROUTE_COLUMNS
from fareweather.sources.literals import literal_table
from fareweather.sources.scratch import cached

_AREA = "pickup_community_area"
_WEATHER_TERMS = (
    "rain_sum_mm",
    "snowfall_sum_cm",
    "wind_speed_10m_max_kmh",
    "temperature_2m_mean_c",
)
TERMS = ("intercept", "log_miles", *_WEATHER_TERMS)


def _prepare_regression_rows(joined: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the model terms and target for trips with positive distance and complete weather."""
    miles = col("trip_miles")
    return (
        joined.filter(is_finite(miles) & (miles > 0))
        .dropna(subset=list(_WEATHER_TERMS))
        .selectExpr(
            "1D AS intercept",
            "ln(trip_miles) AS log_miles",
            *_WEATHER_TERMS,
            "ln(trip_seconds) AS log_seconds",
            *extra_cols,
        )
    )


def fit_district_models(joined: DataFrame, min_rows: int = 50) -> DataFrame:
    """Fit an OLS regression of log duration on log distance and weather per pickup district.

    Districts with collinear terms, such as those with no snowfall, are omitted.
    """
    train_df = _prepare_regression_rows(joined.filter(isnotnull(_AREA)), _AREA)
    fits = least_squares(train_df, [_AREA], TERMS, "log_seconds")
    coefficients_by_term = map_from_arrays(lit(list(TERMS)), "coefficients")
    return fits.filter(col("row_count") >= min_rows).select(
        _AREA,
        explode(coefficients_by_term).alias("term", "coefficient"),
        "row_count",
        sqrt(col("residual_squares") / col("row_count")).alias("rmse"),
    )


def estimate_robust_factors(joined: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Estimate each term's per-unit duration multiplier with a Huber fit robust to meter errors."""
    with cached(_prepare_regression_rows(joined)) as train_df:
        fit = fit_huber(train_df, TERMS, "log_seconds", threshold)
    coefficients = fit.coefficients or [None] * len(TERMS)
    terms = zip(TERMS, coefficients, strict=True)
    return literal_table(
        joined.sparkSession, terms, "term string, coefficient double"
    ).select(
        "term",
        exp("coefficient").alias("factor"),
        lit(fit.row_count).cast("long").alias("row_count"),
    )


def estimate_day_factors(trips: DataFrame) -> DataFrame:
    """Estimate each day's duration multiplier, controlling for route mix; 1 is a typical day."""
    train_df = trips.filter(has_route() & isnotnull("trip_date")).withColumn(
        "log_seconds", log("trip_seconds")
    )
    return fit_day_effects(
        train_df, "trip_date", ROUTE_COLUMNS, "log_seconds"
    ).selectExpr("trip_date", "row_count AS trip_count", "exp(effect) AS day_factor")


def estimate_wet_day_delays(
    trips: DataFrame, weather: DataFrame, min_days: int = 5
) -> DataFrame:
    """Estimate mean wet-day minus dry-day duration and its standard error per pickup district.

    The standard error uses a cluster bootstrap by day, since a day's trips share the same weather.
    """
    daily_totals = (
        aggregate_daily_totals_with_weather(
            trips.filter(isnotnull(_AREA)), weather, _AREA
        )
        .filter(is_wet().isNotNull())
        .groupBy(_AREA, is_wet().alias("wet"), "trip_date")
        .agg(
            F.sum("trips").alias("trips"), (F.sum("hundredths") / 100).alias("minutes")
        )
    )
    return (
        bootstrap_means(daily_totals, [_AREA, "wet"], size="trips", total="minutes")
        .groupBy(_AREA)
        .agg(
            expr("max(cluster_count) FILTER (WHERE wet) AS wet_days"),
            expr("max(cluster_count) FILTER (WHERE NOT wet) AS dry_days"),
            expr("sum(if(wet, mean, -mean)) AS effect_minutes"),
            expr("sqrt(sum(variance)) AS std_error_minutes"),
        )
        .filter((col("wet_days") >= min_days) & (col("dry_days") >= min_days))
    )
