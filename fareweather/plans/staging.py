"""Staging layer: deduplicated, validated trips and weather with standardized descriptions."""

from collections.abc import Collection
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from fareweather.functions.trips import invalid_reason, is_valid, trip_date
from fareweather.operators.joins import get_broadcast_threshold
from fareweather.operators.latest import get_superseded_rows, latest_per_key
from fareweather.operators.sieve import split_duplicate_candidates
from fareweather.schemas import STG_TRIPS, STG_WEATHER, TRIP_CORE_COLUMNS

# Default description and category for weather codes missing from the lookup table.
UNKNOWN_DESCRIPTION = "Unknown"
OTHER_CATEGORY = "Other"

TRIP_KEY = ["unique_key"]

# Deduplication keeps the record with the latest start time. The other columns break ties, in
# schema order, so the result never depends on row order.
_DEDUP_ORDER = ["trip_start_timestamp"] + [
    name
    for name in STG_TRIPS.names
    if name not in ("unique_key", "trip_start_timestamp", "trip_date")
]


def select_staging_columns(trips: DataFrame) -> DataFrame:
    """Select the columns that staging retains from raw or feed rows."""
    return trips.selectExpr(*TRIP_KEY, *_DEDUP_ORDER)


def get_dedup_order(columns: Collection[str] | None = None) -> list[str]:
    """Return the prefix of the dedup order that covers ``TRIP_CORE_COLUMNS`` and ``columns``."""
    required_columns = (
        STG_TRIPS.names if columns is None else {*TRIP_CORE_COLUMNS, *columns}
    )
    last_index = max(
        index for index, name in enumerate(_DEDUP_ORDER) if name in required_columns
    )
    return _DEDUP_ORDER[: last_index + 1]


def get_latest_records(
    trips: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Return the latest record for each trip key, valid or not, with its ``trip_date``.

    Pass the ``columns`` needed beyond ``TRIP_CORE_COLUMNS`` to avoid reading and shuffling the
    rest. Pruning is safe: records that tie up to the last required column agree on all of them.
    """
    order_columns = get_dedup_order(columns)
    records = trips.selectExpr(
        *(name for name in STG_TRIPS.names if name in TRIP_KEY + order_columns)
    )
    return latest_per_key(records, TRIP_KEY, order_columns).withColumn(
        "trip_date", trip_date()
    )


def stage_trips(trips: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Keep the latest record for each trip, then drop invalid records.

    Validation runs after deduplication so that a valid but superseded record never replaces an
    invalid correction.
    """
    return get_latest_records(trips, columns).filter(is_valid())


def stage_stored_trips(trips: DataFrame) -> DataFrame:
    """Return the same rows as ``stage_trips``, optimized for a write that repartitions by day.

    Only potential duplicates are shuffled by key. This takes three passes over ``trips``, so
    the input should be persisted.
    """
    duplicate_candidates, unique_trips = split_duplicate_candidates(
        select_staging_columns(trips),
        TRIP_KEY,
        get_broadcast_threshold(trips.sparkSession),
    )
    valid_unique_trips = unique_trips.filter(is_valid()).withColumn(
        "trip_date", trip_date()
    )
    return stage_trips(duplicate_candidates).unionByName(valid_unique_trips)


def get_rejected_trips(trips: DataFrame) -> DataFrame:
    """Return every record that ``stage_trips`` drops, with its rejection ``reason``."""
    rejected = get_superseded_rows(
        select_staging_columns(trips), TRIP_KEY, _DEDUP_ORDER, latest_too_if=~is_valid()
    )
    reason = when(col("is_latest"), invalid_reason()).otherwise("superseded")
    return rejected.withColumns(
        {"trip_date": trip_date(), "reason": reason}
    ).selectExpr(*STG_TRIPS.names, "reason")


def get_changed_records(
    unchanged: DataFrame, added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Return the keys whose latest record changes because of ``added`` or ``removed`` rows.

    The ``before`` and ``after`` images are null if there is no record; see ``select_change_image``.
    """
    record_expr = f"struct({', '.join(_DEDUP_ORDER)})"
    before = f"{record_expr} AS before"
    after = f"{record_expr} AS after"
    records = unchanged.selectExpr(*TRIP_KEY, before, after)
    for df, image_expr in ((added, after), (removed, before)):
        if df is not None:
            images = df.selectExpr(*TRIP_KEY, image_expr)
            records = records.unionByName(images, allowMissingColumns=True)
    return (
        records.groupBy(*TRIP_KEY)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .filter("before IS DISTINCT FROM after")
    )


def select_change_image(
    changes: DataFrame, image: Literal["before", "after"]
) -> DataFrame:
    """Select the before or after image from ``get_changed_records``, with staged trip columns."""
    records = changes.filter(isnotnull(image)).select(*TRIP_KEY, f"{image}.*")
    return records.withColumn("trip_date", trip_date())


def add_weather_category(weather: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``weather_category``, and prefer the lookup's current description to the stored one."""
    description = coalesce(
        "description", "weather_description", lit(UNKNOWN_DESCRIPTION)
    )
    category = coalesce("category", lit(OTHER_CATEGORY))
    return (
        weather.join(codes, "weather_code", "left")
        .withColumns({"weather_description": description, "weather_category": category})
        .drop("description", "category")
    )


def stage_weather(weather: DataFrame, codes: DataFrame) -> DataFrame:
    """Enrich every weather row with its description and category, and drop ingestion metadata."""
    return add_weather_category(weather, codes).selectExpr(*STG_WEATHER.names)
