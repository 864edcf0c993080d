"""One-off streaming runs that process all files in ``data_dir`` into a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from fareweather.sources.raw import RawTables
from fareweather.sources.warehouse import create_scratch_warehouse
from fareweather.streaming import marts, monitoring, trips, weather


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all archive responses and return the latest weather row for each day."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw, "weather_codes")
    weather.ingest_weather(warehouse, raw.stream("weather_payloads"))
    return warehouse.table("live_weather").read()


def stream_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the rows appended to the raw trip table."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw, "bronze_trips")
    initial_snapshot = warehouse.table("bronze_trips").current
    trips.load_trips(warehouse, raw.stream("source_trips"))
    return (warehouse.table("bronze_trips").current - initial_snapshot).read()


def stream_stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed directly into staging and return the cleaned trips."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw)
    trips.stage_feed(warehouse, raw.stream("source_trips"))
    return warehouse.table("stg_trips").read()


def stream_daily_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw trips and return the incrementally updated daily mart."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw, "bronze_weather", "weather_codes")
    marts.maintain_daily_mart(warehouse, raw.stream("bronze_trips"))
    return warehouse.table("agg_trip_duration_by_weather").read()


def stream_late_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned trip to the latest weather for its date, regardless of arrival order."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw, "weather_codes")
    marts.join_late_weather(
        warehouse, raw.stream("bronze_trips"), raw.stream("weather_payloads")
    )
    return warehouse.table("live_trip_weather").read()


def stream_release_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null keys, invalid trips and late rows in each release of the feed."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw)
    monitoring.watch_releases(warehouse, raw.stream("source_trips"))
    return warehouse.table("release_quality").read()
