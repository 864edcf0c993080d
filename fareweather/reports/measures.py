"""Aggregate expressions over ``aggregate_daily_totals`` rows. Means are weighted by trip count."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when, zeroifnull


def is_wet() -> Column:
    """Return whether the day had any precipitation, or null if unknown."""
    return col("precipitation_sum_mm") > 0


def _total(column: str, condition: Column | None) -> Column:
    return F.sum(column if condition is None else when(condition, col(column)))


def day_count() -> Column:
    """Count distinct dates, so a day with several weather rows counts once."""
    return count_distinct("trip_date").alias("day_count")


def trip_count(condition: Column | None = None) -> Column:
    """Count trips, optionally filtered by ``condition``; 0 if there are none."""
    return zeroifnull(_total("trips", condition)).alias("trip_count")


def avg_duration(condition: Column | None = None) -> Column:
    """Compute the mean of the marts' ``duration_minutes``."""
    mean = _total("hundredths", condition) / _total("trips", condition) / 100
    return mean.alias("avg_duration_minutes")


def avg_metered_minutes() -> Column:
    """Compute the mean duration in minutes directly from the metered seconds."""
    return (F.sum("seconds") / F.sum("trips") / 60).alias("avg_duration_minutes")
