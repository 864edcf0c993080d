"""Transform archive API responses and staged batches into weather table rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnull, lit, when

from fareweather.operators.joins import lookup_join
from fareweather.operators.latest import latest_per_key
from fareweather.operators.ordered import add_running_totals, collapse_runs
from fareweather.plans.staging import UNKNOWN_DESCRIPTION
from fareweather.schemas import BRONZE_WEATHER
from fareweather.sources.answers import (
    MEASURE_COLUMNS,
    is_usable,
    judge_answers,
    explode_responses,
)
from fareweather.sources.scratch import materialize

# The data_source value for rows ingested from the weather archive.
ARCHIVE_SOURCE = "open-meteo"


def prepare_responses(payloads: DataFrame) -> DataFrame:
    """Return the latest report for each day and every rejected response, in a single pass."""
    exploded = explode_responses(judge_answers(payloads))
    keyed = exploded.withColumn("rejected_id", when(~is_usable(), col("payload_id")))
    return latest_per_key(
        keyed, ["weather_date", "rejected_id"], ["fetched_at", "payload_id"]
    )


def to_weather_rows(reports: DataFrame, codes: DataFrame) -> DataFrame:
    """Convert daily reports to weather table rows, with ``payload_id`` as the first column."""
    descriptions = codes.select("weather_code", "description")
    return (
        lookup_join(reports, descriptions, ["weather_code"], "left")
        .withColumns(
            {
                "weather_description": coalesce(
                    "description", lit(UNKNOWN_DESCRIPTION)
                ),
                "ingestion_timestamp": col("fetched_at"),
                "data_source": lit(ARCHIVE_SOURCE),
            }
        )
        .selectExpr("payload_id", *BRONZE_WEATHER.names)
    )


def get_latest_per_day(weather: DataFrame) -> DataFrame:
    """Return the latest row for each day, equivalent to upserting responses in fetch order."""
    return latest_per_key(
        weather, ["weather_date"], ["ingestion_timestamp", "payload_id"]
    )


def build_revision_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each day's weather, with a report count per version."""
    measures = list(MEASURE_COLUMNS.values())
    return collapse_runs(
        reports, "weather_date", ["fetched_at", "payload_id"], measures
    ).selectExpr(
        "weather_date",
        "run_no AS version_no",
        "payload_id",
        "fetched_at AS valid_from",
        "next_run.fetched_at AS valid_to",
        "run_length AS report_count",
        *measures,
    )


def _count_rows_by_batch_date(batches: DataFrame) -> DataFrame:
    """Count rows per batch and date. Output size is bounded by distinct dates, not batch size."""
    return batches.groupBy("batch_id", "weather_date").count()


def validate_batches(batches: DataFrame) -> DataFrame:
    """Return each batch's ``batch_rows`` and ``status``; merging needs unique, non-null dates."""
    status = (
        when(bool_or(isnull("weather_date")), "null_date")
        .when(F.max("count") > 1, "repeated_date")
        .otherwise("merged")
    )
    return (
        _count_rows_by_batch_date(batches)
        .groupBy("batch_id")
        .agg(status.alias("status"), F.sum("count").alias("batch_rows"))
    )


def get_net_batch_updates(batches: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return each date's row from its latest accepted batch, equivalent to merging in order."""
    accepted = lookup_join(
        batches, rejected.select("batch_id"), ["batch_id"], "left_anti"
    )
    return latest_per_key(accepted, ["weather_date"], ["batch_id"])


def compute_merge_counts(batches: DataFrame, existing: DataFrame) -> DataFrame:
    """Count the rows each batch inserts and matches when merged in order, with a running total."""
    batch_statuses = materialize(validate_batches(batches))
    insert_counts = (
        _count_rows_by_batch_date(batches)
        .join(batch_statuses.filter(col("status") == "merged"), "batch_id", "left_semi")
        .groupBy("weather_date")
        .agg(F.min("batch_id").alias("batch_id"))
        .join(existing, "weather_date", "left_anti")
        .groupBy("batch_id")
        .agg(count("*").alias("inserted_rows"))
    )
    merged_rows = when(col("status") == "merged", col("batch_rows")).otherwise(0)
    counts = (
        batch_statuses.join(insert_counts, "batch_id", "left")
        .fillna(0, "inserted_rows")
        .withColumn("merged_rows", merged_rows)
    )
    return add_running_totals(
        counts, "batch_id", {"running_total": "merged_rows"}
    ).selectExpr(
        "batch_id",
        "status",
        "batch_rows",
        "inserted_rows",
        "merged_rows - inserted_rows AS matched_rows",
        "running_total",
    )
