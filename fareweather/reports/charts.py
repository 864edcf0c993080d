"""Datasets for the dashboard's six charts and its filter totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, grouping_id, trunc

from fareweather.functions.trips import duration_hundredths
from fareweather.plans.marts import aggregate_daily_totals_with_weather
from fareweather.reports.measures import avg_duration, day_count, is_wet, trip_count


def daily_duration(
    trips: DataFrame,
    weather: DataFrame,
    measures: tuple[str, ...] = ("precipitation_sum_mm", "snowfall_sum_cm"),
) -> DataFrame:
    """Return daily mean duration and weather ``measures``, taking the max if a day's rows differ."""
    return (
        aggregate_daily_totals_with_weather(trips, weather)
        .groupBy("trip_date")
        .agg(
            trip_count(),
            avg_duration(),
            *(F.max(name).alias(name) for name in measures)
        )
    )


def duration_by(
    trips: DataFrame, weather: DataFrame, *dimensions: str | Column
) -> DataFrame:
    """Compute day count, trip count and mean duration by ``dimensions``, keeping null groups."""
    totals = aggregate_daily_totals_with_weather(trips, weather)
    return totals.groupBy(*dimensions).agg(day_count(), trip_count(), avg_duration())


def duration_by_precipitation(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute mean duration by precipitation, flagging rainy days."""
    return duration_by(
        trips, weather, "precipitation_sum_mm", is_wet().alias("is_rainy")
    )


def duration_by_snowfall(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute mean duration and distance by snowfall, flagging snowy days."""
    is_snowy = (col("snowfall_sum_cm") > 0).alias("is_snowy")
    avg_miles = (F.sum("miles") / F.sum("trips")).alias("avg_trip_miles")
    return (
        aggregate_daily_totals_with_weather(trips, weather)
        .groupBy("snowfall_sum_cm", is_snowy)
        .agg(day_count(), trip_count(), avg_duration(), avg_miles)
    )


def build_filter_cube(joined: DataFrame) -> DataFrame:
    """Build a cube of trip count, taxi count and mean duration by month, category and company.

    The ``rolled_up`` bitmask (4 = month, 2 = category, 1 = company) separates subtotals from nulls.
    Trips are pre-aggregated by taxi and dimensions, so only those rows incur the 8x fan-out.
    """
    dimensions = ("trip_month", "weather_category", "company")
    per_taxi = (
        joined.withColumn("trip_month", trunc("trip_date", "month"))
        .groupBy(*dimensions, "taxi_id")
        .agg(
            count("*").alias("trips"), F.sum(duration_hundredths()).alias("hundredths")
        )
    )
    cube = per_taxi.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        trip_count(),
        count_distinct("taxi_id").alias("taxi_count"),
        avg_duration(),
    )
    return cube.select(
        "rolled_up", *dimensions, "trip_count", "taxi_count", "avg_duration_minutes"
    )
