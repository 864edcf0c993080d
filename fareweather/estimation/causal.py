"""Estimate the causal effect of rain on trip duration.

Rain is confounded with season, riders and destinations. To adjust for this, log duration and rain
are each regressed on distance, location, hour, month and the other weather variables. The effect
is the slope between the two residuals (Robinson, 1988). It is causal only if there are no
unobserved confounders.

Outliers are not dropped. Meter errors are downweighted using a fit that includes rain, so that
real delays are not mistaken for errors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expm1,
    expr,
    hour,
    isnotnull,
    least,
    lit,
    month,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from fareweather.estimation import features
from fareweather.estimation.additive import AdditiveModel
from fareweather.estimation.duration import (
    fit_duration_model,
    log_minutes,
    trip_features,
    huber_weight,
)
from fareweather.estimation.features import Features, PlausibleRanges
from fareweather.sources.scratch import keeps_only_result, materialize

_CELL_KEYS = ["pickup_community_area", "start_hour"]
# A cell needs this many rainy days and this many dry days for its own estimate to be used.
_MIN_DAYS = 10


def estimate_rain_effects(
    trips: DataFrame, weather: DataFrame, plausible: PlausibleRanges = PlausibleRanges()
) -> DataFrame:
    """Estimate the minutes a rainy day adds to a typical trip, per pickup district and hour.

    ``naive_minutes`` is the mean metered duration on rainy days minus that on dry days.
    ``effect_percent`` and ``effect_minutes`` shrink each cell's estimate toward the citywide one
    based on the between-cell variance; ``own_weight`` is the weight on the cell's own estimate.
    Standard errors are clustered by day. Estimates are null without rainy and dry days to compare.
    """
    daily_products = _aggregate_residual_products(trips, weather, plausible)
    city_estimate = _estimate_slopes(daily_products, []).first()
    cell_estimates = materialize(
        _estimate_slopes(daily_products.filter(isnotnull(_CELL_KEYS[0])), _CELL_KEYS)
    )

    city_slope = lit(city_estimate.slope).cast("double")
    city_variance = lit(city_estimate.variance).cast("double")
    has_enough_data = (least("rainy_days", "dry_days") >= _MIN_DAYS) & (
        col("variance") > 0
    )
    deviation = when(has_enough_data, col("slope") - city_slope)
    precision = when(has_enough_data, 1 / col("variance"))
    # Variance around the citywide slope in excess of sampling error (DerSimonian and Laird).
    excess_variance = (
        F.sum(precision * deviation * deviation) - count(deviation)
    ) / F.sum(precision)
    between_variance = max(cell_estimates.agg(excess_variance).first()[0] or 0.0, 0.0)

    weight = when(
        has_enough_data, between_variance / (between_variance + col("variance"))
    ).otherwise(0.0)
    effect = city_slope + weight * zeroifnull(deviation)
    variance = (1 - weight) * between_variance + (1 - weight) ** 2 * city_variance
    dry_minutes = col("typical_dry_minutes")
    return cell_estimates.select(
        *_CELL_KEYS,
        col("trips").alias("trip_count"),
        "rainy_days",
        "dry_days",
        expr("""try_divide(rainy_minutes, rainy_trips)
            - try_divide(dry_minutes, trips - rainy_trips) AS naive_minutes"""),
        (expm1(effect) * 100).alias("effect_percent"),
        (dry_minutes * expm1(effect)).alias("effect_minutes"),
        (dry_minutes * exp(effect) * sqrt(variance)).alias("std_error_minutes"),
        weight.alias("own_weight"),
    )


@keeps_only_result
def _build_weighted_trips(
    trips: DataFrame, weather: DataFrame, controls: Features
) -> DataFrame:
    """Return each trip's features, ``weight``, predicted dry minutes (``if_dry``) and residual."""
    features_df = materialize(
        features.with_weather(trips, weather)
        .filter(isnotnull("rain_sum_mm"))
        .withColumn("start_hour", hour("trip_start_timestamp"))
        .withColumn("rainy", (col("rain_sum_mm") > 0).cast("double"))
        .select(
            *_CELL_KEYS,
            "trip_date",
            "rainy",
            "trip_seconds",
            log_minutes(),
            *controls.columns(),
        )
    )
    model = fit_duration_model(
        features_df, controls | Features({"rainy": col("rainy")})
    )
    rain_effect = model.curves["log_minutes"].slopes.get("rainy", 0.0) * col("rainy")
    return model.with_effects(features_df).select(
        *features_df.columns,
        huber_weight(model).alias("weight"),
        exp(model.prediction("log_minutes") - rain_effect).alias("if_dry"),
        model.residual("log_minutes").alias("missed"),
    )


@keeps_only_result
def _aggregate_residual_products(
    trips: DataFrame, weather: DataFrame, plausible: PlausibleRanges
) -> DataFrame:
    """Aggregate sufficient statistics for the residual-on-residual slope by cell and day."""
    controls = (
        trip_features(plausible)
        | features.categorical_features("month", month("trip_date") - 1, 12)
        | features.snow_features(plausible)
        | features.wind_and_temperature_features(plausible)
    )
    weighted_trips = _build_weighted_trips(trips, weather, controls)
    weight = col("weight")
    initial_model = AdditiveModel.untrained(controls, log_minutes=0.0, rainy=0.0)
    model = initial_model.improved(weighted_trips, weight).improved(
        weighted_trips, weight
    )
    return (
        model.with_effects(weighted_trips)
        .withColumns({"x": model.residual("rainy"), "y": model.residual("log_minutes")})
        .groupBy(*_CELL_KEYS, "trip_date", "rainy")
        .agg(
            expr("count(*) AS trips"),
            expr("sum(trip_seconds / 60) AS minutes"),
            expr("sum(if_dry) AS if_dry"),
            expr("sum(weight) AS weight"),
            expr("sum(weight * missed) AS missed"),
            expr("sum(weight * x * y) AS xy"),
            expr("sum(weight * x * x) AS xx"),
        )
    )


def _estimate_slopes(products: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each group's ``slope``, its day-clustered ``variance``, and unadjusted totals."""
    sum_cols = ("trips", "minutes", "if_dry", "weight", "missed", "xy", "xx")
    sums = (F.sum(name).alias(name) for name in sum_cols)
    # Expanded form of the sum over days of (xy - slope * xx) ** 2.
    sum_squared_scores = expr("abs(xy_xy - 2 * slope * xy_xx + slope * slope * xx_xx)")
    return (
        products.groupBy(*group_cols, "trip_date", "rainy")
        .agg(*sums)
        .groupBy(*group_cols)
        .agg(
            expr("sum(trips) AS trips"),
            expr("sum(trips * rainy) AS rainy_trips"),
            expr("count_if(rainy = 1) AS rainy_days"),
            expr("count_if(rainy = 0) AS dry_days"),
            expr("sum(minutes * rainy) AS rainy_minutes"),
            expr("sum(minutes * (1 - rainy)) AS dry_minutes"),
            expr("sum(if_dry) / sum(trips) * exp(sum(missed) / sum(weight))").alias(
                "typical_dry_minutes"
            ),
            expr(
                "if(min(rainy) < max(rainy), try_divide(sum(xy), sum(xx)), NULL) AS slope"
            ),
            expr("sum(xy * xy) AS xy_xy"),
            expr("sum(xy * xx) AS xy_xx"),
            expr("sum(xx * xx) AS xx_xx"),
            expr("sum(xx) AS all_xx"),
        )
        .withColumn("variance", try_divide(sum_squared_scores, F.pow("all_xx", 2)))
        .drop("xy_xy", "xy_xx", "xx_xx", "all_xx")
    )
