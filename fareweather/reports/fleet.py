"""Weather impact on fleet demand, revenue and idle time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lead,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fareweather.functions.days import DayRange
from fareweather.functions.numeric import money_sum, money_total
from fareweather.functions.trips import trip_date
from fareweather.operators.joins import lookup_join
from fareweather.plans.marts import key_by_trip_date
from fareweather.plans.trip_load import LOAD_WINDOW

MAX_WAIT_MINUTES = 120


def demand_and_revenue(
    trips: DataFrame, weather: DataFrame, date_range: DayRange = LOAD_WINDOW
) -> DataFrame:
    """Compute daily trips, revenue and tip rate by weather category, including zero-trip days."""
    revenue_aggs = (
        money_sum(name).alias(name) for name in ("trip_total", "tips", "fare")
    )
    daily_revenue = trips.groupBy("trip_date").agg(
        count("*").alias("trips"), *revenue_aggs
    )
    return (
        key_by_trip_date(weather)
        .filter(date_range.holds_day(col("trip_date")))
        .join(daily_revenue, "trip_date", "left")
        .groupBy("weather_category")
        .agg(
            count("*").alias("day_count"),
            avg(zeroifnull("trips")).alias("trips_per_day"),
            (money_total("trip_total") / count("*")).alias("revenue_per_day"),
            try_divide(money_total("tips"), money_total("fare")).alias("tip_rate"),
        )
    )


def _wait_micros(end_column: str, next_start: Column) -> Column:
    """Return the microseconds between two trips; null if they overlap or the taxi was off duty."""
    wait = next_start - col(end_column)
    on_duty = wait.between(
        expr("INTERVAL 0 MINUTES"), expr(f"INTERVAL {MAX_WAIT_MINUTES} MINUTES")
    )
    return when(on_duty, (wait * 1_000_000).cast("long").cast("double"))


def _add_wait_to_next_span(spans: DataFrame, *partition_columns: str) -> DataFrame:
    """Add the wait between each span's last trip and the next span's first trip to its totals."""
    next_start = lead("first_start").over(
        Window.partitionBy(*partition_columns).orderBy("first_start")
    )
    wait = col("wait")
    return (
        spans.withColumn("next_start", next_start)
        .withColumn("wait", _wait_micros("last_end", col("next_start")))
        .withColumns(
            {
                "waits": col("waits") + wait.isNotNull().cast("long"),
                "micros": col("micros") + zeroifnull(wait),
            }
        )
    )


def _waits_per_taxi_day(trips: DataFrame) -> DataFrame:
    """Count and sum the waits after trips for each taxi and day, without sorting individual trips.

    ``taxi_id`` can be skewed, as one ID may be a terminal shared by much of the fleet. Trips are
    therefore pre-aggregated into spans, first by start time and then by day, and only the spans
    are sorted. Start times are rounded to 15 minutes, so there are few per day. When trips share
    a start time, all but the last use that same time as their next start.
    """
    start_column = "trip_start_timestamp"
    end_column = "trip_end_timestamp"
    same_start_wait = _wait_micros(end_column, col(start_column))
    last_trip_wait = _wait_micros("last_end", col(start_column))
    start_time_spans = (
        trips.filter(isnotnull("taxi_id") & isnotnull(start_column))
        .groupBy("taxi_id", start_column)
        .agg(
            F.max(struct("unique_key", end_column))[end_column].alias("last_end"),
            count(same_start_wait).alias("waits"),
            zeroifnull(F.sum(same_start_wait)).alias("micros"),
        )
        .withColumns(
            {
                "waits": col("waits") - last_trip_wait.isNotNull().cast("long"),
                "micros": col("micros") - zeroifnull(last_trip_wait),
                "first_start": col(start_column),
                "trip_date": trip_date(),
            }
        )
    )
    daily_spans = (
        _add_wait_to_next_span(start_time_spans, "taxi_id", "trip_date")
        .groupBy("taxi_id", "trip_date")
        .agg(
            F.min("first_start").alias("first_start"),
            max_by("last_end", "first_start").alias("last_end"),
            F.sum("waits").alias("waits"),
            F.sum("micros").alias("micros"),
        )
    )
    return _add_wait_to_next_span(daily_spans, "taxi_id").select(
        "taxi_id", "trip_date", "waits", "micros"
    )


def idle_time(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute mean idle time between trips, by the weather category on the earlier trip's date."""
    waits = _waits_per_taxi_day(trips).filter("waits > 0")
    categories = key_by_trip_date(weather).select("trip_date", "weather_category")
    return (
        lookup_join(waits, categories, ["trip_date"], "left")
        .groupBy("weather_category")
        .agg(
            F.sum("waits").alias("gap_count"),
            count_distinct("taxi_id").alias("taxi_count"),
            (F.sum("micros") / F.sum("waits") / 60e6).alias("avg_idle_minutes"),
        )
    )
