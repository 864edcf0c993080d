"""Trip-level and daily marts that join trips to daily weather.

A trip appears once per weather row for its date, or once with null weather if there is no match.
Columns omitted from the staged trips are also omitted from the marts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from fareweather.functions.numeric import exact_mean
from fareweather.functions.trips import duration_hundredths, duration_minutes
from fareweather.operators.joins import lookup_join
from fareweather.schemas import DAILY_MART, DAILY_MART_WEATHER, TRIP_WEATHER_JOINED


def _select_in_schema_order(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(*(name for name in schema.names if name in df.columns))


def key_by_trip_date(weather: DataFrame) -> DataFrame:
    """Rename ``weather_date`` to the join key ``trip_date``."""
    return weather.withColumnRenamed("weather_date", "trip_date")


def join_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the trip-level mart by adding duration and daily weather to each cleaned trip."""
    with_duration = trips.withColumn("duration_minutes", duration_minutes())
    joined = lookup_join(
        with_duration, key_by_trip_date(weather), ["trip_date"], "left"
    )
    return _select_in_schema_order(joined, TRIP_WEATHER_JOINED)


def _daily_aggregates(trips: DataFrame) -> list[Column]:
    avg_cols = (
        c
        for c in ("duration_minutes", "trip_miles", "trip_total")
        if c in trips.columns
    )
    return [
        count("*").alias("trip_count"),
        F.min("duration_minutes").alias("min_duration_minutes"),
        F.max("duration_minutes").alias("max_duration_minutes"),
        *(exact_mean(name).alias(f"avg_{name}") for name in avg_cols),
    ]


def daily_mart(joined: DataFrame) -> DataFrame:
    """Aggregate trip count, duration, distance and cost by date and weather."""
    daily = joined.groupBy("trip_date", *DAILY_MART_WEATHER).agg(
        *_daily_aggregates(joined)
    )
    return _select_in_schema_order(daily, DAILY_MART)


def daily_mart_from_staging(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the same rows as ``daily_mart`` without building the trip-level mart.

    Trips are aggregated first, so only daily rows are joined to the weather. A weather row stored
    twice doubles that day's trip count and leaves the means unchanged.
    """
    with_duration = trips.withColumn("duration_minutes", duration_minutes())
    daily = with_duration.groupBy("trip_date").agg(*_daily_aggregates(with_duration))
    weather_counts = (
        key_by_trip_date(weather).groupBy("trip_date", *DAILY_MART_WEATHER).count()
    )
    trip_count = col("trip_count") * coalesce("count", lit(1))
    joined = daily.join(weather_counts, "trip_date", "left").withColumn(
        "trip_count", trip_count
    )
    return _select_in_schema_order(joined, DAILY_MART)


def aggregate_daily_totals(trips: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Compute additive totals by ``trip_date`` and ``extra_keys``. Spark prunes unused totals."""
    return trips.groupBy("trip_date", *extra_keys).agg(
        count("*").alias("trips"),
        F.sum(duration_hundredths()).alias("hundredths"),
        F.sum(col("trip_seconds").cast("double")).alias("seconds"),
        F.sum("trip_miles").alias("miles"),
    )


def aggregate_daily_totals_with_weather(
    trips: DataFrame, weather: DataFrame, *extra_keys: str | Column
) -> DataFrame:
    """Left join ``aggregate_daily_totals`` to weather, giving a pre-aggregated trip-level mart."""
    return aggregate_daily_totals(trips, *extra_keys).join(
        key_by_trip_date(weather), "trip_date", "left"
    )
