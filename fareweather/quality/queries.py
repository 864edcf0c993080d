"""Data quality queries over raw tables. Those that do not read the feed also accept a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from fareweather.functions.trips import trip_date
from fareweather.operators.profile import profile_columns
from fareweather.plans.layers import open_layers
from fareweather.quality import assumptions, data_tests, reconciliation
from fareweather.sources.raw import RawTables


def data_tests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each of the thirteen data tests."""
    return data_tests.summarize_test_results(open_layers(spark, data_dir))


def data_tests_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail each data test."""
    return data_tests.find_failing_values(open_layers(spark, data_dir))


def source_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trips that differ between the public feed and the raw table."""
    raw = RawTables(spark, data_dir)
    return reconciliation.find_feed_mismatches(
        raw.read("source_trips"), raw.read("bronze_trips")
    )


def layer_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily trip row counts across layers."""
    return reconciliation.reconcile_layer_counts(open_layers(spark, data_dir))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's duplicate trip keys and whether their rows conflict."""
    return reconciliation.classify_duplicate_keys(
        RawTables(spark, data_dir).read("source_trips")
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and cardinality for every raw trip column, by month."""
    trips = open_layers(spark, data_dir).bronze("bronze_trips")
    return profile_columns(trips, trunc(trip_date(), "month"), "trip_month")


def weather_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup coverage, description mismatches and affected trips per weather code."""
    layers = open_layers(spark, data_dir)
    weather = layers.bronze("bronze_weather")
    codes = layers.bronze("weather_codes")
    return assumptions.code_coverage(weather, codes, layers.trips())


def meter_clock_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metered durations with trip start and end times for each company."""
    return assumptions.meter_agreement(open_layers(spark, data_dir).trips("company"))


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's publication lag in weeks for each month's trips."""
    return assumptions.arrival_lag(RawTables(spark, data_dir).read("source_trips"))
