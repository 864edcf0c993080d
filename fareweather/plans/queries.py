"""Read-only queries that run the ingestion plans against a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from fareweather.plans import backfill, history, trip_load, weather_ingest
from fareweather.plans.layers import open_layers
from fareweather.plans.staging import get_latest_records
from fareweather.sources.answers import extract_daily_reports, judge_answers
from fareweather.sources.raw import RawTables


def agg_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart in a single pass over the trips, without persisting any table."""
    return open_layers(spark, data_dir).daily("trip_total")


def dedup_latest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each trip key, before validation."""
    return get_latest_records(open_layers(spark, data_dir).bronze("bronze_trips"))


def weather_payload_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten usable archive responses into typed rows, one per response and day."""
    raw = RawTables(spark, data_dir)
    reports = extract_daily_reports(judge_answers(raw.read("weather_payloads")))
    return weather_ingest.to_weather_rows(reports, raw.read("weather_codes"))


def weather_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each day's weather, which upserts do not retain."""
    payloads = RawTables(spark, data_dir).read("weather_payloads")
    return weather_ingest.build_revision_history(
        extract_daily_reports(judge_answers(payloads))
    )


def weather_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each staged weather batch would insert and match."""
    raw = RawTables(spark, data_dir)
    return weather_ingest.compute_merge_counts(
        raw.read("weather_batches"), raw.read("bronze_weather")
    )


def backfill_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks of each backfill, showing which still need fetching on restart."""
    raw = RawTables(spark, data_dir)
    classified_responses = judge_answers(raw.read("weather_payloads"))
    return backfill.build_resume_plan(raw.read("backfill_runs"), classified_responses)


def weather_gap_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests needed to fill gaps in the weather data, and the trips each affects."""
    layers = open_layers(spark, data_dir)
    return backfill.build_gap_refetch_plan(
        layers.bronze("bronze_weather"), layers.trips()
    )


def trips_load_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows an incremental load would append and skip after each feed release."""
    return trip_load.count_loads_by_release(
        RawTables(spark, data_dir).read("source_trips")
    )


def daily_figures_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip and weather metrics as of each release, to trace why a metric changed."""
    raw = RawTables(spark, data_dir)
    reports = extract_daily_reports(judge_answers(raw.read("weather_payloads")))
    return history.figures_as_known(
        raw.read("source_trips"), reports, raw.read("weather_codes")
    )
