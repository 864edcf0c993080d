"""Streaming ingestion of weather archive responses, keeping the latest row per day."""

from pyspark.sql import DataFrame

from fareweather.jobs.weather import screen_responses
from fareweather.plans.weather_ingest import get_latest_per_day
from fareweather.sources.warehouse import Warehouse
from fareweather.streaming.runner import Flow, get_checkpoint_folder, run_flows


def merge_responses(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Merge responses into ``live_weather`` and quarantine the invalid ones.

    Existing and new rows are deduplicated by latest fetch time, so a late-arriving stale response
    never overwrites newer data, and the merge is idempotent.
    """
    table = warehouse.table("live_weather")
    valid_df = screen_responses(warehouse, payloads).rows
    table.replace(get_latest_per_day(table.read().unionByName(valid_df)))


def ingest_weather(
    warehouse: Warehouse, payloads: DataFrame, every: str | None = None
) -> None:
    """Update ``live_weather`` from a stream of daily and backfill responses."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_responses(warehouse, batch_df)

    run_flows(
        Flow(payloads, get_checkpoint_folder(warehouse, "weather"), process_batch),
        every=every,
    )
