"""Significance tests and correlations between trip duration and weather."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    nullifzero,
    var_pop,
    var_samp,
    when,
)

from fareweather.functions.numeric import has_multiple_values
from fareweather.functions.trips import duration_minutes
from fareweather.plans.marts import key_by_trip_date
from fareweather.schemas import WEATHER_MEASURES
from fareweather.sources.literals import literal_table

CONDITIONS = {
    "rain": "rain_sum_mm > 0",
    "snow": "snowfall_sum_cm > 0",
    "frost": "temperature_2m_mean_c < 0",
    "wind": "wind_speed_10m_max_kmh >= 30",
}


def _fill_missing_groups(
    group_names: tuple[str, ...], key_column: str, stats: DataFrame
) -> DataFrame:
    """Return one row per group name, with nulls for groups missing from ``stats``."""
    all_groups = literal_table(
        stats.sparkSession, [(name,) for name in group_names], f"{key_column} string"
    )
    return all_groups.join(stats, key_column, "left")


def condition_contrasts(daily_mart: DataFrame) -> DataFrame:
    """Run Welch's t-test on daily mean duration, comparing days with and without each condition.

    The unit of observation is the day, because all trips on a day share the same weather.
    """
    observations = daily_mart.selectExpr(
        "avg_duration_minutes",
        *(f"{predicate} AS {name}" for name, predicate in CONDITIONS.items()),
    ).unpivot("avg_duration_minutes", list(CONDITIONS), "condition_name", "holds")

    agg_exprs = []
    for group, in_group in {"with": col("holds"), "without": ~col("holds")}.items():
        value = when(in_group, col("avg_duration_minutes"))
        variance_of_mean = when(
            has_multiple_values(value), var_samp(value) / count(value)
        ).otherwise(0.0)
        agg_exprs += [
            count(value).alias(f"days_{group}"),
            avg(value).alias(f"mean_{group}"),
            when(count(value) > 1, variance_of_mean).alias(f"noise_{group}"),
        ]
    condition_stats = observations.groupBy("condition_name").agg(*agg_exprs)
    return (
        _fill_missing_groups(tuple(CONDITIONS), "condition_name", condition_stats)
        .fillna(0, ["days_with", "days_without"])
        .withColumn("noise", nullifzero(col("noise_with") + col("noise_without")))
        .selectExpr(
            "condition_name",
            "days_with",
            "days_without",
            "mean_with",
            "mean_without",
            "(mean_with - mean_without) / sqrt(noise) AS t_statistic",
            """1 / (pow(noise_with / noise, 2) / nullifzero(days_with - 1)
                + pow(noise_without / noise, 2) / nullifzero(days_without - 1)
            ) AS degrees_of_freedom""",
        )
    )


def duration_correlations(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares fit of duration on each weather measure.

    Measures are constant within a day, so the daily count, mean and variance are sufficient.
    """
    minutes = duration_minutes()
    daily_stats = trips.groupBy("trip_date").agg(
        count("*").alias("n"),
        avg(minutes).alias("y"),
        var_pop(minutes).alias("within"),
        F.min(minutes).alias("shortest"),
        F.max(minutes).alias("longest"),
    )
    readings = key_by_trip_date(weather).unpivot(
        "trip_date", WEATHER_MEASURES, "measure_name", "x"
    )
    pairs = daily_stats.join(readings.filter(isnotnull("x")), "trip_date")

    measure_window = Window.partitionBy("measure_name")
    pair_count = F.sum("n").over(measure_window)
    deviations = {
        f"d{name}": col(name)
        - expr(f"sum(n * {name})").over(measure_window) / pair_count
        for name in ("x", "y")
    }
    regression_stats = (
        pairs.withColumns(deviations)
        .groupBy("measure_name")
        .agg(
            expr("sum(n) AS pair_count"),
            expr("sum(n * x) / sum(n) AS mean_x"),
            expr("sum(n * y) / sum(n) AS mean_y"),
            expr("sum(n * dx * dy) AS xy"),
            expr("if(min(x) < max(x), sum(n * dx * dx), NULL) AS xx"),
            expr(
                "if(min(shortest) < max(longest), sum(n * (within + dy * dy)), NULL) AS yy"
            ),
        )
    )
    return _fill_missing_groups(
        WEATHER_MEASURES, "measure_name", regression_stats
    ).selectExpr(
        "measure_name",
        "coalesce(pair_count, 0) AS pair_count",
        "try_divide(xy, sqrt(xx) * sqrt(yy)) AS correlation",
        "try_divide(xy, xx) AS slope",
        "mean_y - slope * mean_x AS intercept",
    )
