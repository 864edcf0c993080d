"""Incremental load logic from the public feed into the raw trip table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, min_by

from fareweather.functions.days import DayRange
from fareweather.operators.joins import anti_join_wide_rows
from fareweather.operators.ordered import add_running_totals
from fareweather.schemas import BRONZE_TRIPS, CENSUS_TRACTS

# The date range covered by the analysis.
LOAD_WINDOW = DayRange(date(2023, 6, 1), date(2023, 12, 31))


def starts_in(date_range: DayRange) -> Column:
    """Return whether a trip starts within ``date_range``, or null if its start time is null."""
    return date_range.holds_instant(col("trip_start_timestamp"))


def to_raw_trips(feed: DataFrame) -> DataFrame:
    """Conform feed rows to the schema of the raw trip table."""
    tract_casts = {name: col(name).cast("string") for name in CENSUS_TRACTS}
    return feed.withColumns(tract_casts).selectExpr(*BRONZE_TRIPS.names)


def get_new_trips(
    feed: DataFrame, existing: DataFrame, window: DayRange = LOAD_WINDOW
) -> DataFrame:
    """Return feed rows in ``window`` whose key has not been loaded yet, including duplicates.

    Null keys never match, so every load treats those rows as new.
    """
    incoming = feed.filter(starts_in(window))
    return to_raw_trips(
        anti_join_wide_rows(incoming, existing, "unique_key", arrival="published_at")
    )


def count_loads_by_release(
    feed: DataFrame, window: DayRange = LOAD_WINDOW
) -> DataFrame:
    """Count the rows a load after each release would append and skip, starting from an empty table.

    Loads are not replayed. A key's rows are appended by the first release that contains it and
    skipped by all later ones, and each load appends every null-key row published so far.
    """
    in_window = starts_in(window)
    has_key = isnotnull("unique_key")
    release_counts = feed.groupBy("published_at").agg(
        count_if(in_window & has_key).alias("keyed"),
        count_if(in_window & ~has_key).alias("keyless"),
    )
    first_seen = (
        feed.filter(in_window & has_key)
        .groupBy("unique_key", "published_at")
        .count()
        .groupBy("unique_key")
        .agg(
            F.min("published_at").alias("first"),
            min_by("count", "published_at").alias("rows"),
        )
        .groupBy(col("first").alias("published_at"))
        .agg(F.sum("rows").alias("fresh"))
    )
    counts = release_counts.join(first_seen, "published_at", "left").fillna(0, "fresh")
    loads = add_running_totals(
        counts, "published_at", {"null_key_rows": "keyless"}
    ).selectExpr(
        "published_at",
        "fresh + null_key_rows AS appended_rows",
        "null_key_rows",
        "keyed - fresh AS skipped_rows",
    )
    return add_running_totals(loads, "published_at", {"table_rows": "appended_rows"})
