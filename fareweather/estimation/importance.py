"""Weather feature importance for trip duration, controlling for distance, location and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    struct,
    weekofyear,
    zeroifnull,
)

from fareweather.estimation.duration import (
    fit_duration_model,
    log_minutes,
    trip_features,
    huber_weight,
)
from fareweather.estimation.features import (
    PlausibleRanges,
    spline_features,
    aggregate_daily_weather,
)
from fareweather.operators.least_squares import least_squares
from fareweather.schemas import WEATHER_MEASURES
from fareweather.sources.scratch import keeps_only_result, materialize

# Spline knots, in standard deviations from each measure's mean.
_KNOTS = (-1.0, 0.0, 1.0)
_RIDGE_PENALTY = 1e-3


def rank_weather_measures(
    trips: DataFrame,
    weather: DataFrame,
    num_folds: int = 5,
    plausible: PlausibleRanges = PlausibleRanges(),
) -> DataFrame:
    """Rank weather measures by how much a spline of each improves a baseline without weather.

    Cross-validation holds out whole weeks. Trips on the same day share their weather, so holding
    out individual trips would cause leakage and reward a measure for merely identifying the day.
    Errors are in log minutes. ``importance`` is the fraction of between-day residual variance that
    the measure explains; it is near or below zero for an uninformative measure.
    """
    observations = materialize(
        _unpivot_standardized_measures(
            _aggregate_daily_residuals(trips, plausible), weather, num_folds
        )
    )
    spline = spline_features("measure", col("score"), _KNOTS)
    terms = ["intercept", *spline.numbers]
    design_matrix = observations.select(
        "*", lit(1.0).alias("intercept"), *spline.columns()
    )

    training = design_matrix.withColumn(
        "step", explode(sequence(lit(1), lit(num_folds - 1)))
    )
    training = training.withColumn("fold", (col("fold") + col("step")) % num_folds)
    fits = least_squares(
        training, ["measure_name", "fold"], terms, "error", "n", _RIDGE_PENALTY
    )
    prediction_sql = " + ".join(
        f"coefficients[{index}] * {term}" for index, term in enumerate(terms)
    )
    scores = (
        design_matrix.join(fits, ["measure_name", "fold"], "left")
        .withColumn("left_over", expr(f"error - coalesce({prediction_sql}, 0)"))
        .groupBy("measure_name")
        .agg(
            expr(
                "1 - try_divide(sum(n * pow(left_over, 2)), sum(n * pow(error, 2))) AS share"
            ),
            expr("sqrt(sum(n * (scatter + pow(error, 2))) / sum(n)) AS rmse_without"),
            expr("sqrt(sum(n * (scatter + pow(left_over, 2))) / sum(n)) AS rmse_with"),
            expr("count(score) AS day_count"),
            expr("sum(trips) AS trip_count"),
        )
        .withColumn("importance", F.round(zeroifnull("share"), 9))
    )
    columns = (
        "measure_name",
        "importance",
        "rmse_without",
        "rmse_with",
        "day_count",
        "trip_count",
    )
    # There is only one row per measure, so collecting them into a single array is safe.
    ranking = array_sort(collect_list(struct(-col("importance"), *columns)))
    return (
        scores.agg(ranking.alias("ranking"))
        .select(posexplode("ranking"))
        .select(
            (col("pos") + 1).alias("importance_rank"),
            *(f"col.{name}" for name in columns),
        )
    )


@keeps_only_result
def _aggregate_daily_residuals(
    trips: DataFrame, plausible: PlausibleRanges
) -> DataFrame:
    """Return each day's trip count, total weight ``n``, and baseline residual mean and variance.
    All trips are included, but likely meter faults are down-weighted.
    """
    features = trip_features(plausible)
    training = materialize(
        trips.filter(isnotnull("trip_date")).select(
            "trip_date", log_minutes(), *features.columns()
        )
    )
    model = fit_duration_model(training, features)
    return (
        model.with_effects(training)
        .withColumns(
            {"missed": model.residual("log_minutes"), "weight": huber_weight(model)}
        )
        .groupBy("trip_date")
        .agg(
            expr("count(*) AS trips"),
            expr("sum(weight) AS n"),
            expr("sum(weight * missed) / sum(weight) AS error"),
            expr("sum(weight * missed * missed) / sum(weight) AS square"),
        )
        .selectExpr(
            "trip_date", "trips", "n", "error", "abs(square - error * error) AS scatter"
        )
    )


def _unpivot_standardized_measures(
    residuals: DataFrame, weather: DataFrame, num_folds: int
) -> DataFrame:
    """Unpivot to one row per day and measure, with its z-score (``score``) and ``fold``."""
    window = Window.partitionBy("measure_name")
    readings = residuals.join(
        aggregate_daily_weather(weather), "trip_date", "left"
    ).unpivot(residuals.columns, WEATHER_MEASURES, "measure_name", "value")
    stddev = stddev_pop("value").over(window) + 1e-9
    mean_error = expr("sum(n * error)").over(window) / F.sum("n").over(window)
    return readings.withColumns(
        {
            "score": (col("value") - avg("value").over(window)) / stddev,
            "error": col("error") - mean_error,
            "fold": weekofyear("trip_date") % num_folds,
        }
    )
