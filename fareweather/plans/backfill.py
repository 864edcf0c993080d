"""Backfill planning for outstanding weather archive requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    floor,
    isnotnull,
    lag,
    lit,
    when,
    year,
    zeroifnull,
)

from fareweather.functions.days import DayRange, explode_date_chunks
from fareweather.plans.marts import key_by_trip_date, aggregate_daily_totals

# The analysis year, and the default number of days per archive request.
BACKFILL_RANGE = DayRange.of_year(2023)
CHUNK_DAYS = 60


def build_resume_plan(runs: DataFrame, classified_responses: DataFrame) -> DataFrame:
    """Return each backfill run's chunks with their attempt count and completion status.

    An empty response also completes its chunk, since retrying would return no more data.
    """
    chunk_days = coalesce("chunk_days", lit(CHUNK_DAYS))
    chunks = runs.select(
        "run_id", explode_date_chunks(col("start_date"), col("end_date"), chunk_days)
    )
    attempts = (
        classified_responses.filter(isnotnull("run_id"))
        .withColumnsRenamed({"start_date": "chunk_start", "end_date": "chunk_end"})
        .groupBy("run_id", "chunk_start", "chunk_end")
        .agg(
            count("*").alias("attempts"),
            bool_or(col("status").isin("ok", "empty")).alias("is_done"),
        )
    )
    return (
        chunks.join(attempts, ["run_id", "chunk_start", "chunk_end"], "left")
        .fillna({"attempts": 0, "is_done": False})
        .select(*chunks.columns, "attempts", "is_done")
    )


def build_gap_refetch_plan(
    weather: DataFrame,
    trips: DataFrame,
    date_range: DayRange = BACKFILL_RANGE,
    chunk_days: int = CHUNK_DAYS,
) -> DataFrame:
    """Return requests covering the days without usable weather, with their affected trip counts.

    A day is usable if any of its rows has non-null precipitation. Requests never span two years.
    """
    calendar = weather.sparkSession.range(1).select(
        date_range.each_day().alias("trip_date")
    )
    usable_weather = key_by_trip_date(weather).filter(isnotnull("precipitation_sum_mm"))
    missing_days = calendar.join(usable_weather, "trip_date", "left_anti").join(
        aggregate_daily_totals(trips), "trip_date", "left"
    )

    day = col("trip_date")
    year_window = Window.partitionBy(year(day)).orderBy(day)
    follows_missing_day = lag(day).over(year_window).eqNullSafe(date_sub(day, 1))
    gaps = missing_days.withColumn(
        "opening", when(~follows_missing_day, day)
    ).withColumn("gap_start", F.max("opening").over(year_window))
    return (
        gaps.groupBy(
            "gap_start", floor(datediff(day, "gap_start") / chunk_days).alias("chunk")
        )
        .agg(
            F.min(day).alias("chunk_start"),
            F.max(day).alias("chunk_end"),
            count("*").alias("day_count"),
            zeroifnull(F.sum("trips")).alias("trip_count"),
        )
        .drop("gap_start", "chunk")
    )
