"""Data quality monitoring for each release of the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull

from fareweather.functions.trips import is_valid
from fareweather.operators.merge import upsert
from fareweather.sources.warehouse import Warehouse
from fareweather.streaming.runner import Flow, get_checkpoint_folder, run_flows

# Releases are weekly, so a row that is two weeks old has missed its expected release.
LATE_AFTER_HOURS = 336


def release_quality(feed: DataFrame) -> DataFrame:
    """Count total, null-key, null-start, invalid and late rows per release, in batch or streaming."""
    delay = col("published_at") - col("trip_start_timestamp")
    return feed.groupBy("published_at").agg(
        count("*").alias("row_count"),
        count_if(isnull("unique_key")).alias("null_key_rows"),
        count_if(isnull("trip_start_timestamp")).alias("null_start_rows"),
        count_if(~is_valid()).alias("invalid_rows"),
        count_if(delay > expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")).alias("late_rows"),
    )


def watch_releases(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> None:
    """Incrementally update the ``release_quality`` table.

    The running counts live in Spark's state store. Each batch emits updated totals for the
    affected releases, and upserting them is idempotent.
    """

    def upsert_totals(totals_df: DataFrame, _: int) -> None:
        table = warehouse.table("release_quality")
        table.replace(upsert(table.read(), totals_df, "published_at"))

    checkpoint = get_checkpoint_folder(warehouse, "release_quality")
    run_flows(Flow(release_quality(feed), checkpoint, upsert_totals), every=every)
