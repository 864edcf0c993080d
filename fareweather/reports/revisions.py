"""Impact on published metrics of revising the weather data or changing the join date.

Each trip is counted once: a day with multiple weather rows uses their minimum category.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, convert_timezone, count, isnotnull, lit, to_date

from fareweather.plans.marts import aggregate_daily_totals
from fareweather.reports.measures import avg_metered_minutes, trip_count

# The time zone that defines calendar days in weather archive requests.
WEATHER_ZONE = "US/Central"


def _category_per_day(
    weather: DataFrame, date_alias: str, category_alias: str
) -> DataFrame:
    by_date = weather.groupBy(col("weather_date").alias(date_alias))
    return by_date.agg(F.min("weather_category").alias(category_alias))


def category_transitions(
    trips: DataFrame, old_weather: DataFrame, new_weather: DataFrame
) -> DataFrame:
    """Count days and trips by old and new weather category, including unchanged pairs."""
    return (
        aggregate_daily_totals(trips)
        .filter(isnotnull("trip_date"))
        .join(
            _category_per_day(old_weather, "trip_date", "old_category"),
            "trip_date",
            "left",
        )
        .join(
            _category_per_day(new_weather, "trip_date", "new_category"),
            "trip_date",
            "left",
        )
        .groupBy("old_category", "new_category")
        .agg(count("*").alias("day_count"), trip_count(), avg_metered_minutes())
    )


def local_day_transitions(
    trips: DataFrame, weather: DataFrame, time_zone: str = WEATHER_ZONE
) -> DataFrame:
    """Count trips by the weather categories of their UTC date (used by the marts) and local date.

    ``shifted_trips`` counts the trips whose UTC and local dates differ.
    """
    local_start = convert_timezone(lit("UTC"), lit(time_zone), "trip_start_timestamp")
    is_shifted = col("local_date") != col("trip_date")
    return (
        aggregate_daily_totals(trips, to_date(local_start).alias("local_date"))
        .filter(isnotnull("trip_date"))
        .join(
            _category_per_day(weather, "trip_date", "utc_category"), "trip_date", "left"
        )
        .join(
            _category_per_day(weather, "local_date", "local_category"),
            "local_date",
            "left",
        )
        .groupBy("utc_category", "local_category")
        .agg(
            trip_count(),
            trip_count(is_shifted).alias("shifted_trips"),
            avg_metered_minutes(),
        )
    )
