"""Approximate aggregates using mergeable sketches, for metrics that are costly to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from fareweather.reports.distributions import PERCENTILES
from fareweather.schemas import COORDINATES

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Tracking this many routes bounds each count's error at 0.1% of its category's trips.
_ROUTES_TRACKED = 4_000
_BUSY_ROUTE_MIN_SHARE = 0.0075


def daily_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate daily median and tail durations in seconds. Each estimate is an observed value."""
    fractions = [percent / 100 for percent in PERCENTILES]
    daily_stats = trips.groupBy("trip_date").agg(
        count("*").alias("trip_count"),
        percentile_approx("trip_seconds", fractions, _QUANTILE_ACCURACY).alias(
            "seconds"
        ),
    )
    quantile_exprs = (
        f"seconds[{i}] AS p{percent}_seconds" for i, percent in enumerate(PERCENTILES)
    )
    return daily_stats.selectExpr("trip_date", "trip_count", *quantile_exprs)


def active_taxis(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate distinct taxis per day, month and weather category from daily HLL sketches."""
    # Hash the ID because the sketch ignores empty strings, which are valid IDs.
    taxi_hash = when(isnotnull("taxi_id"), xxhash64("taxi_id"))
    daily_sketches = trips.groupBy("trip_date").agg(
        count("*").alias("trips"),
        hll_sketch_agg(taxi_hash, _REGISTER_BITS).alias("taxis"),
    )
    grains = daily_sketches.join(
        weather, col("trip_date") == col("weather_date"), "left"
    ).selectExpr(
        "trips",
        "taxis",
        "string(trip_date) AS day",
        "substring_index(day, '-', 2) AS month",
        "weather_category AS category",
    )
    return (
        grains.unpivot(
            ["trips", "taxis"], ["day", "month", "category"], "grain", "grain_value"
        )
        .groupBy("grain", "grain_value")
        .agg(
            F.sum("trips").alias("trip_count"),
            hll_sketch_estimate(hll_union_agg("taxis")).alias("taxi_estimate"),
        )
    )


def busy_routes(trip_weather: DataFrame) -> DataFrame:
    """Return the point-to-point routes with about 1% or more of a weather category's trips.

    Routes with at least 1% are always included; routes below 0.5% never are.
    """
    # Adding zero normalizes -0.0 to 0.0; doubles round-trip through strings without loss.
    route_key = (
        f"concat_ws(' ', {', '.join(f'string({name} + 0D)' for name in COORDINATES)})"
    )
    top_k_expr = f"approx_top_k({route_key}, {round(2 / _BUSY_ROUTE_MIN_SHARE)}, {_ROUTES_TRACKED})"
    top_routes = (
        trip_weather.dropna(subset=list(COORDINATES))
        .groupBy("weather_category")
        .agg(count("*").alias("category_trips"), expr(top_k_expr).alias("routes"))
    )
    coordinate_exprs = (
        f"double(split(item, ' ')[{i}]) AS {name}" for i, name in enumerate(COORDINATES)
    )
    return (
        top_routes.select("weather_category", "category_trips", inline("routes"))
        .filter(col("count") >= _BUSY_ROUTE_MIN_SHARE * col("category_trips"))
        .selectExpr(
            "weather_category",
            *coordinate_exprs,
            "count AS trip_estimate",
            "category_trips",
        )
    )
