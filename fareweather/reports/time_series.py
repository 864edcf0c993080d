"""Time series reports that compare each day with a trailing window.

Daily rows are exploded to the later dates that depend on them, which avoids a global sort.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from fareweather.functions.numeric import has_multiple_values
from fareweather.plans.marts import key_by_trip_date, aggregate_daily_totals
from fareweather.reports.charts import daily_duration
from fareweather.reports.measures import avg_metered_minutes, trip_count


def _explode_to_following_days(df: DataFrame, max_age_days: int) -> DataFrame:
    """Copy each row to its own date and the next ``max_age_days``, with the offset as ``age``."""
    exploded = df.withColumn("age", explode(sequence(lit(0), lit(max_age_days))))
    return exploded.withColumn("trip_date", date_add("trip_date", "age"))


def daily_anomalies(
    trips: DataFrame,
    weather: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 7,
) -> DataFrame:
    """Compute the z-score of each day's mean duration against a trailing baseline."""
    daily_stats = daily_duration(trips, weather).filter(isnotnull("trip_date"))
    is_current_day = col("age") == 0
    metric_columns = ("avg_duration_minutes", "precipitation_sum_mm", "snowfall_sum_cm")
    prior_duration = when(~is_current_day, col("avg_duration_minutes"))
    has_baseline = (count(prior_duration) >= min_baseline_days) & has_multiple_values(
        prior_duration
    )
    deviation = col("avg_duration_minutes") - col("baseline_minutes")
    return (
        _explode_to_following_days(daily_stats, lookback_days)
        .groupBy("trip_date")
        .agg(
            *(
                F.max(when(is_current_day, col(name))).alias(name)
                for name in metric_columns
            ),
            count(prior_duration).alias("baseline_days"),
            avg(prior_duration).alias("baseline_minutes"),
            when(has_baseline, stddev_samp(prior_duration)).alias("spread"),
        )
        .filter(isnotnull("avg_duration_minutes"))
        .withColumn("z_score", try_divide(deviation, "spread"))
        .drop("spread")
    )


def snow_recovery(trips: DataFrame, weather: DataFrame, max_days: int = 8) -> DataFrame:
    """Return mean duration by days since snowfall; ``max_days`` means at least that long or never."""
    snow_days = (
        key_by_trip_date(weather).filter("snowfall_sum_cm > 0").select("trip_date")
    )
    since_snow = (
        _explode_to_following_days(snow_days, max_days)
        .groupBy("trip_date")
        .agg(F.min("age").alias("age"))
    )
    return (
        aggregate_daily_totals(trips)
        .filter(isnotnull("trip_date"))
        .join(since_snow, "trip_date", "left")
        .groupBy(coalesce("age", lit(max_days)).alias("days_since_snow"))
        .agg(count("*").alias("day_count"), trip_count(), avg_metered_minutes())
    )
