"""Column expressions for trip date, duration and validation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnan, isnotnull, rint, to_date, when


def trip_date() -> Column:
    """Return the trip's UTC start date, which joins to weather without time zone conversion."""
    return to_date("trip_start_timestamp")


def duration_hundredths() -> Column:
    """Return the duration in whole hundredths of a minute, so sums are order-independent."""
    # Whole seconds never produce a rounding tie, so the cheaper half-to-even rounding is enough.
    return rint(col("trip_seconds") / 60 * 100)


def duration_minutes() -> Column:
    """Return the duration in minutes, rounded to 2 decimals."""
    return duration_hundredths() / 100


def elapsed_minutes() -> Column:
    """Return the minutes between the start and end timestamps, independent of the meter."""
    return expr(
        "cast(trip_end_timestamp - trip_start_timestamp AS decimal(20, 6)) / 60D"
    )


def invalid_reason() -> Column:
    """Return the reason a trip's meter readings are invalid, or null if they are valid."""
    seconds = col("trip_seconds")
    miles = col("trip_miles")
    return (
        when(seconds.isNull(), "seconds_missing")
        .when(seconds <= 0, "seconds_not_positive")
        .when(miles.isNull() | isnan(miles), "miles_missing")
        .when(miles < 0, "miles_negative")
    )


def is_valid() -> Column:
    """Check whether the trip has a positive duration and a non-negative distance; never null."""
    return invalid_reason().isNull()


def has_route() -> Column:
    """Check whether both the pickup and drop-off districts are non-null."""
    return isnotnull("pickup_community_area") & isnotnull("dropoff_community_area")
