"""Checks on the marts' assumptions: code lookup coverage, meter accuracy and feed latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    floor,
    isnotnull,
    struct,
    trunc,
    when,
    zeroifnull,
)

from fareweather.functions.days import DayRange
from fareweather.functions.trips import elapsed_minutes, trip_date
from fareweather.plans.marts import key_by_trip_date, aggregate_daily_totals
from fareweather.plans.trip_load import LOAD_WINDOW, starts_in

# Start and end times are rounded to 15 minutes, so elapsed time may be off by this much.
CLOCK_TOLERANCE_MINUTES = 15


def code_coverage(weather: DataFrame, codes: DataFrame, trips: DataFrame) -> DataFrame:
    """Report lookup coverage and affected days and trips for each raw weather code, including null.

    Trips with an unlisted code are charted as ``Other``. ``reworded_rows`` counts the rows whose
    stored description differs from the current one in the lookup table.
    """
    is_listed = isnotnull("category")
    description_changed = is_listed & ~col("weather_description").eqNullSafe(
        col("description")
    )
    return (
        key_by_trip_date(weather)
        .join(codes, "weather_code", "left")
        .groupBy("weather_code", is_listed.alias("is_listed"), "trip_date")
        .agg(count_if(description_changed).alias("reworded_rows"))
        .join(aggregate_daily_totals(trips), "trip_date", "left")
        .groupBy("weather_code", "is_listed")
        .agg(
            count("*").alias("day_count"),
            F.max("trip_date").alias("last_day"),
            F.sum("reworded_rows").alias("reworded_rows"),
            zeroifnull(F.sum("trips")).alias("trip_count"),
        )
    )


def meter_agreement(trips: DataFrame) -> DataFrame:
    """Count the trips per company whose metered duration disagrees with the elapsed time.

    ``confirmed_avg_minutes`` averages only the trips where the two agree. Its difference from
    ``avg_minutes`` shows how much the company's faulty meters bias the published means.
    """
    metered_minutes = col("trip_seconds") / 60
    diff_minutes = when(elapsed_minutes() >= 0, metered_minutes - elapsed_minutes())
    within_tolerance = F.abs(diff_minutes) <= CLOCK_TOLERANCE_MINUTES
    return trips.groupBy("company").agg(
        count("*").alias("trip_count"),
        count_if(diff_minutes.isNull()).alias("unclocked_trips"),
        count_if(diff_minutes > CLOCK_TOLERANCE_MINUTES).alias("overmetered_trips"),
        count_if(diff_minutes < -CLOCK_TOLERANCE_MINUTES).alias("undermetered_trips"),
        avg(metered_minutes).alias("avg_minutes"),
        avg(when(within_tolerance, metered_minutes)).alias("confirmed_avg_minutes"),
    )


def arrival_lag(feed: DataFrame, window: DayRange = LOAD_WINDOW) -> DataFrame:
    """Count each month's trips by publication lag in whole weeks, with the cumulative share.

    Shows how long late-arriving data affects a month. Each trip counts once, by the earliest start
    in its first release. Null-key rows are excluded because they cannot be deduplicated.
    """
    first_seen = (
        feed.filter(starts_in(window) & isnotnull("unique_key"))
        .withColumn("trip_date", trip_date())
        .groupBy("unique_key")
        .agg(F.min(struct("published_at", "trip_date")).alias("first"))
        .select("first.*")
    )
    lag_weeks = floor(datediff("published_at", "trip_date") / 7).alias("lag_weeks")
    month_window = Window.partitionBy("trip_month")
    cumulative_trips = F.sum("trip_count").over(month_window.orderBy("lag_weeks"))
    return (
        first_seen.groupBy(trunc("trip_date", "month").alias("trip_month"), lag_weeks)
        .agg(count("*").alias("trip_count"))
        .withColumn(
            "share_published", cumulative_trips / F.sum("trip_count").over(month_window)
        )
    )
