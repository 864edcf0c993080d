"""Incremental updates of the marts from streaming trips and weather.

Min and max aggregates cannot be retracted, so the dates affected by a batch are recomputed from the
staged trips. This fully removes the contribution of any superseded trip.
"""

from pyspark.sql import DataFrame

from fareweather.functions.trips import duration_minutes
from fareweather.jobs.incremental import refresh_changed_days, refresh_changed_trips
from fareweather.jobs.models import build_model
from fareweather.operators.joins import lookup_join
from fareweather.plans.marts import key_by_trip_date, daily_mart_from_staging
from fareweather.plans.staging import add_weather_category
from fareweather.sources.warehouse import Warehouse
from fareweather.streaming.runner import Flow, get_checkpoint_folder, run_flows
from fareweather.streaming.trips import build_staging_flow
from fareweather.streaming.weather import merge_responses


def maintain_daily_mart(
    warehouse: Warehouse, trips: DataFrame, every: str | None = None
) -> None:
    """Incrementally update the daily mart from a stream of raw trips and the stored weather."""
    build_model(warehouse, "stg_weather")

    def refresh_mart() -> None:
        staging_tables = [warehouse.table("stg_trips"), warehouse.table("stg_weather")]
        mart = warehouse.table("agg_trip_duration_by_weather")
        refresh_changed_days(mart, staging_tables, daily_mart_from_staging)

    run_flows(
        build_staging_flow(warehouse, trips, "daily_mart", then=refresh_mart),
        every=every,
    )


def join_late_weather(
    warehouse: Warehouse,
    trips: DataFrame,
    payloads: DataFrame,
    every: str | None = None,
) -> None:
    """Update ``live_trip_weather`` from streams of raw trips and weather archive responses.

    Trips are written immediately, and their weather is backfilled or corrected when it arrives.
    """

    def enrich_with_weather(staged_df: DataFrame, weather_df: DataFrame) -> DataFrame:
        daily_weather_df = key_by_trip_date(
            add_weather_category(weather_df, warehouse.read("weather_codes"))
        )
        with_duration_df = staged_df.withColumn("duration_minutes", duration_minutes())
        return lookup_join(with_duration_df, daily_weather_df, ["trip_date"], "left")

    def refresh_trip_weather() -> None:
        staged_table = warehouse.table("stg_trips")
        weather_table = warehouse.table("live_weather")
        refresh_changed_trips(
            warehouse.table("live_trip_weather"),
            staged_table,
            weather_table,
            enrich_with_weather,
        )

    def process_weather_batch(batch_df: DataFrame, _: int) -> None:
        merge_responses(warehouse, batch_df)
        refresh_trip_weather()

    run_flows(
        Flow(
            payloads,
            get_checkpoint_folder(warehouse, "late_weather_answers"),
            process_weather_batch,
        ),
        build_staging_flow(
            warehouse, trips, "late_weather_trips", then=refresh_trip_weather
        ),
        every=every,
    )
