"""Dry runs: each query runs a job against a scratch warehouse and returns its output.

The warehouse is seeded from the raw tables in ``data_dir``, which are never modified, and exists
until the Spark application ends.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    to_date,
)

from fareweather.functions.trips import trip_date
from fareweather.jobs import housekeeping, incremental, models, setup, trips, weather
from fareweather.jobs.refresh import refresh
from fareweather.operators.joins import equi_join
from fareweather.operators.merge import count_row_occurrences
from fareweather.plans.layers import DerivedLayers
from fareweather.reports.revisions import category_transitions
from fareweather.sources.raw import RawTables
from fareweather.sources.scratch import create_scratch_folder
from fareweather.sources.warehouse import create_scratch_warehouse

_WEATHER_TABLES = ("bronze_weather", "weather_codes")


def bronze_tables_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate both raw tables, and return their row counts per day."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw)
    setup.create_raw_tables(
        warehouse, raw.read("bronze_trips"), raw.read("bronze_weather")
    )

    def read_row_days(name: str) -> DataFrame:
        table = warehouse.existing(name)
        row_day = to_date(table.layout.day_column).alias("row_day")
        return table.read().select(lit(name).alias("table_name"), row_day)

    row_days = read_row_days("bronze_trips").unionByName(
        read_row_days("bronze_weather")
    )
    return row_days.groupBy("table_name", "row_day").agg(count("*").alias("row_count"))


def secure_trips_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips through the secure view, which hides payment type from general users."""
    RawTables(spark, data_dir).read("bronze_trips").createOrReplaceTempView(
        "bronze_trips"
    )
    return setup.create_secure_view(spark, "bronze_trips")


def weather_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid archive responses and return the validation status of every response."""
    raw = RawTables(spark, data_dir)
    return weather.validate_responses(
        create_scratch_warehouse(raw), raw.read("weather_payloads")
    )


def weather_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all daily runs and return the weather table."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw, *_WEATHER_TABLES)
    weather.replay_daily(warehouse, raw.read("weather_payloads"))
    return warehouse.read("bronze_weather")


def weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the analysis year and return the weather table."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw, *_WEATHER_TABLES)
    weather.backfill(warehouse, raw.read("weather_payloads"))
    return warehouse.read("bronze_weather")


def weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches and return the weather table."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw, "bronze_weather")
    weather.merge_batches(warehouse, raw.read("weather_batches"))
    return warehouse.read("bronze_weather")


def trips_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental load from the feed and return the raw trip table."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw)
    setup.create_raw_tables(warehouse, trips=raw.read("bronze_trips"))
    trips.load_trips(warehouse.table("bronze_trips"), raw.read("source_trips"))
    return warehouse.read("bronze_trips")


def trips_load_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load twice to simulate a retry, and count the rows appended per run and day."""
    raw = RawTables(spark, data_dir)
    table = create_scratch_warehouse(raw, "bronze_trips").table("bronze_trips")

    def run_load(run_no: int) -> DataFrame:
        before = table.current
        trips.load_trips(table, raw.read("source_trips"))
        appended = table.current - before
        return appended.read().withColumns(
            {"run_no": lit(run_no), "trip_date": trip_date()}
        )

    return (
        reduce(DataFrame.unionByName, map(run_load, (1, 2)))
        .groupBy("run_no", "trip_date")
        .agg(
            count("*").alias("appended_rows"),
            count_if(isnull("unique_key")).alias("null_key_rows"),
        )
    )


def trips_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed by trip key and return the raw trip table."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw, "bronze_trips")
    trips.merge_corrections(warehouse.table("bronze_trips"), raw.read("source_trips"))
    return warehouse.read("bronze_trips")


def trips_month_reload(
    spark: SparkSession, data_dir: str, year: int = 2023, month: int = 11
) -> DataFrame:
    """Reload one month from the feed and return the raw trip table."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw)
    setup.create_raw_tables(warehouse, trips=raw.read("bronze_trips"))
    trips.reload_month(
        warehouse.table("bronze_trips"), raw.read("source_trips"), year, month
    )
    return warehouse.read("bronze_trips")


def trips_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the quarantine table of raw trip rows rejected during cleaning."""
    warehouse = create_scratch_warehouse(RawTables(spark, data_dir), "bronze_trips")
    trips.quarantine_trips(warehouse)
    return warehouse.read("rejected_trips")


def _build_and_read_model(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    warehouse = create_scratch_warehouse(
        RawTables(spark, data_dir), "bronze_trips", *_WEATHER_TABLES
    )
    for name in names:
        models.build_model(warehouse, name)
    return warehouse.read(names[-1])


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the staging table of cleaned trips."""
    return _build_and_read_model(spark, data_dir, "stg_trips")


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the weather staging table with standardised descriptions and categories."""
    return _build_and_read_model(spark, data_dir, "stg_weather")


def trip_weather_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both staging tables, then build and return the trip-level mart."""
    return _build_and_read_model(
        spark, data_dir, "stg_trips", "stg_weather", "trip_weather_joined"
    )


def agg_trip_duration_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily mart without writing the intermediate tables."""
    raw = RawTables(spark, data_dir)
    mart = create_scratch_warehouse(raw).table("agg_trip_duration_by_weather")
    mart.replace(DerivedLayers(raw).daily("trip_total"))
    return mart.read()


def models_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lookup and all four models, and summarise what was written."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw, "bronze_trips", "bronze_weather")
    models.build_models(warehouse, raw.read("weather_codes"))
    return models.summarize_models(warehouse)


def marts_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips and return the updated daily mart; ``is_changed`` flags new or modified rows."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw, "bronze_trips", *_WEATHER_TABLES)
    models.build_models(warehouse, by_day=True)
    before = warehouse.read("agg_trip_duration_by_weather")
    trips.load_trips(warehouse.table("bronze_trips"), raw.read("source_trips"))
    incremental.update_models(warehouse)
    after = warehouse.read("agg_trip_duration_by_weather")
    return (
        count_row_occurrences(after, before)
        .filter("left_rows > 0")
        .selectExpr(*after.columns, "right_rows = 0 AS is_changed")
    )


def weather_revision_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge revised weather, restate the marts, and report the trips that change category."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw, "bronze_trips", *_WEATHER_TABLES)
    models.build_models(warehouse, by_day=True)
    before = warehouse.read("stg_weather")
    weather.merge_batches(warehouse, raw.read("weather_batches"))
    incremental.update_models(warehouse)
    return category_transitions(
        warehouse.read("stg_trips"), before, warehouse.read("stg_weather")
    )


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (weather, trips, models and tests) and return the daily mart."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw, "bronze_trips", "bronze_weather")
    payloads = raw.read("weather_payloads")
    feed = raw.read("source_trips")
    refresh(warehouse, payloads, feed, raw.read("weather_codes"))
    return warehouse.read("agg_trip_duration_by_weather")


def _summarize_view(spark: SparkSession, view: str) -> DataFrame:
    df = spark.table(view)
    day = col("trip_date") if "trip_date" in df.columns else trip_date()
    trips_per_row = col("trip_count") if "trip_count" in df.columns else lit(1)
    name = lit(view.rpartition(".")[2])
    return df.groupBy(name.alias("object_name"), day.alias("trip_date")).agg(
        count("*").alias("row_count"),
        F.sum(trips_per_row).alias("trip_count"),
        lit(len(df.columns)).alias("column_count"),
        lit("payment_type" in df.columns).alias("has_payment_type"),
    )


def warehouse_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the published views per day from new sessions, before and after a trip load."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw, "bronze_trips", *_WEATHER_TABLES)
    models.build_models(warehouse, by_day=True)
    views = setup.publish_views(warehouse, f"trial_{uuid.uuid4().hex}")
    summary_dir = create_scratch_folder(spark)

    def write_view_summaries(phase: str) -> None:
        session = spark.newSession()
        summary = reduce(
            DataFrame.union, (_summarize_view(session, view) for view in views)
        )
        summary.select(lit(phase).alias("phase"), "*").write.mode("append").parquet(
            summary_dir
        )

    write_view_summaries("before")
    trips.load_trips(warehouse.table("bronze_trips"), raw.read("source_trips"))
    incremental.update_models(warehouse)
    write_view_summaries("after")
    return spark.read.parquet(summary_dir)


def trips_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and compact trips, and return daily row counts with file stats before and after."""
    raw = RawTables(spark, data_dir)
    table = create_scratch_warehouse(raw).table("bronze_trips")
    table.replace(raw.read("bronze_trips"))
    trips.load_trips(table, raw.read("source_trips"))
    before = housekeeping.get_daily_file_stats(table.current)
    housekeeping.compact(table)
    after = housekeeping.get_daily_file_stats(table.current)
    by_day = table.read().groupBy(trip_date().alias("trip_date"))
    counts = count("*").alias("row_count"), count_distinct("unique_key").alias(
        "key_count"
    )
    metrics = (
        by_day.agg(*counts),
        before.selectExpr(
            "trip_date", "bytes AS bytes_before", "files AS files_before"
        ),
        after.selectExpr("trip_date", "files AS files_after"),
    )
    return reduce(
        lambda a, b: equi_join(a, b, ["trip_date"], "inner", nulls_match=True), metrics
    )


def company_name_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the lookup that maps company name variants to canonical names."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw)
    models.build_company_names(warehouse, DerivedLayers(raw).trips("company"))
    return warehouse.read("company_names")
