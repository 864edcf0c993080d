"""Trip reconciliation between the feed and the raw table, and across layers."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from fareweather.functions.days import DayRange
from fareweather.functions.digests import row_digest
from fareweather.functions.trips import is_valid, trip_date
from fareweather.operators.joins import lookup_join
from fareweather.operators.merge import count_row_occurrences
from fareweather.plans.layers import Layers, StoredLayers
from fareweather.plans.marts import key_by_trip_date
from fareweather.plans.staging import TRIP_KEY, get_latest_records
from fareweather.plans.trip_load import LOAD_WINDOW, to_raw_trips, starts_in
from fareweather.schemas import BRONZE_TRIPS
from fareweather.sources.scratch import materialize


def find_feed_mismatches(
    feed: DataFrame, bronze_trips: DataFrame, window: DayRange = LOAD_WINDOW
) -> DataFrame:
    """Find trip keys in ``window`` that were never loaded, were withdrawn, or whose rows differ.

    Only the key and a digest of each row are shuffled.
    """

    def compute_digests(trips: DataFrame) -> DataFrame:
        keyed_trips = trips.filter(isnotnull("unique_key") & starts_in(window))
        return keyed_trips.select("unique_key", *row_digest(BRONZE_TRIPS.names))

    key_counts = (
        count_row_occurrences(
            compute_digests(to_raw_trips(feed)), compute_digests(bronze_trips)
        )
        .groupBy("unique_key")
        .agg(
            F.sum("left_rows").alias("source_rows"),
            F.sum("right_rows").alias("bronze_rows"),
            bool_or(col("left_rows") != col("right_rows")).alias("differs"),
        )
    )
    status = (
        when(col("bronze_rows") == 0, "missing")
        .when(col("source_rows") == 0, "withdrawn")
        .otherwise("different")
    )
    return key_counts.filter("differs").select(
        "unique_key", status.alias("status"), "source_rows", "bronze_rows"
    )


def _count_rows_by_day(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("trip_date").agg(count("*").alias(count_column))


def reconcile_layer_counts(layers: Layers) -> DataFrame:
    """Count each day's raw, superseded, invalid, staged and joined trip rows, plus weather rows.

    In a warehouse, staged and joined counts come from the stored tables, so a stale or corrupt
    layer shows up as a day whose counts do not reconcile.
    """
    trips = layers.bronze("bronze_trips")
    weather = key_by_trip_date(layers.bronze("bronze_weather")).dropna(
        subset="trip_date"
    )
    latest_by_day = get_latest_records(trips, columns=()).groupBy("trip_date")
    daily_counts = [
        _count_rows_by_day(trips.withColumn("trip_date", trip_date()), "raw"),
        latest_by_day.agg(
            count("*").alias("picked"), count_if(is_valid()).alias("valid")
        ),
        _count_rows_by_day(weather, "reported"),
    ]
    if isinstance(layers, StoredLayers):
        staged_expr, joined_expr = "staged", "joined"
        daily_counts += [
            _count_rows_by_day(layers.trips(), staged_expr),
            _count_rows_by_day(layers.joined(), joined_expr),
        ]
    else:
        staged_expr = "valid"
        joined_expr = "valid * greatest(reported, 1)"
    all_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), daily_counts
    )
    return (
        all_counts.groupBy("trip_date")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in all_counts.columns[1:]))
        .filter(f"raw + {staged_expr} + {joined_expr} > 0")
        .selectExpr(
            "trip_date",
            "raw AS bronze_rows",
            "raw - picked AS superseded_rows",
            "picked - valid AS invalid_rows",
            f"{staged_expr} AS staged_rows",
            "reported AS weather_rows",
            f"{joined_expr} AS joined_rows",
        )
    )


def classify_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Summarize duplicate feed keys to distinguish exact copies, revisions and ties for latest.

    Duplicate keys are rare, so they are found from two columns and only their rows are compared.
    """
    duplicate_keys = materialize(
        feed.filter(isnotnull("unique_key"))
        .groupBy("unique_key")
        .agg(
            count("*").alias("row_count"),
            count_distinct("published_at").alias("release_count"),
        )
        .filter("row_count > 1")
    )
    start_column = "trip_start_timestamp"
    digests = feed.select("unique_key", start_column, *row_digest(BRONZE_TRIPS.names))
    versions = lookup_join(digests, duplicate_keys, TRIP_KEY, "inner").distinct()
    return (
        versions.groupBy(*duplicate_keys.columns, start_column)
        .count()
        .groupBy("unique_key", "row_count")
        .agg(
            F.sum("count").alias("version_count"),
            F.max("release_count").alias("release_count"),
            F.min(start_column).alias("first_start"),
            F.max(start_column).alias("last_start"),
            F.max(struct(start_column, "count"))["count"].alias("latest_versions"),
        )
    )
