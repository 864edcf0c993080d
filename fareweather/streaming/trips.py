"""Streaming ingestion of the feed into the raw and staged trip tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from fareweather.functions.days import DayRange
from fareweather.functions.trips import is_valid
from fareweather.jobs.keys import TripKeys, apply_changes
from fareweather.plans.staging import (
    get_changed_records,
    get_latest_records,
    select_change_image,
    stage_stored_trips,
    select_staging_columns,
)
from fareweather.plans.trip_load import LOAD_WINDOW, to_raw_trips, starts_in
from fareweather.sources.scratch import materialize
from fareweather.sources.tables import ProgressMarkers
from fareweather.sources.warehouse import Warehouse
from fareweather.streaming.memory import (
    KeyStateStore,
    StatefulBatch,
    materialize_stateful_batch,
)
from fareweather.streaming.runner import Flow, run_flows

log = logging.getLogger(__name__)


def load_trips(
    warehouse: Warehouse,
    feed: DataFrame,
    window: DayRange = LOAD_WINDOW,
    every: str | None = None,
) -> dict[int, int]:
    """Append new trips to ``bronze_trips`` exactly once; return the appended row count per batch.

    A key is new if it was not in the table when the stream first started, so the result matches a
    single batch load regardless of batch boundaries. Only the first batch reads the existing keys.
    Each batch ID is committed with its rows, so replayed batches are detected and skipped.
    """
    state_store = KeyStateStore(warehouse, "trip_load")
    if not state_store.checkpoint.holds("origin.json"):
        initial_table = warehouse.existing("bronze_trips")
        state_store.inherit(initial_table.read())
        state_store.checkpoint.create_json(
            "origin.json", {"version": initial_table.version}
        )
    appended_counts = {}

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        stateful_batch = materialize_stateful_batch(batch_df, warehouse.spark)
        table = warehouse.existing("bronze_trips")
        if batch_id > table.marks.get(state_store.name, -1):
            appended_counts[batch_id] = table.append(
                stateful_batch.uninherited_rows(), {state_store.name: batch_id}
            )
            log.info(
                "batch %d appended %d trip row(s)", batch_id, appended_counts[batch_id]
            )

    incoming_df = to_raw_trips(feed.filter(starts_in(window)))
    run_flows(
        Flow(state_store.attach(incoming_df), state_store.checkpoint, append_batch),
        every=every,
    )
    return appended_counts


def _get_latest_invalid_records(df: DataFrame) -> DataFrame:
    return get_latest_records(df.filter(~is_valid()))


def _bootstrap_state(
    warehouse: Warehouse, state_store: KeyStateStore, epoch: int
) -> None:
    """Seed the state with the trips that another job wrote to ``stg_trips``."""
    staged_table = warehouse.table("stg_trips")
    invalid_table = warehouse.table("invalid_trips")
    if bronze_version := staged_table.marks.get("bronze_trips"):
        # The last writer was a batch job, and batch jobs do not retain invalid records.
        invalid_table.replace(
            _get_latest_invalid_records(
                warehouse.table("bronze_trips").at(bronze_version).read()
            )
        )
    if staged_table.current or invalid_table.current:
        state_store.inherit(
            staged_table.read().unionByName(invalid_table.read()), epoch
        )


def _merge_trip_batch(
    warehouse: Warehouse,
    batch: StatefulBatch,
    markers: ProgressMarkers,
    state_in_sync: bool,
) -> None:
    """Merge a batch of trips into ``stg_trips``. The merge is idempotent and order-independent.

    An invalid record may supersede a valid one that arrives later, so invalid records are retained
    in ``invalid_trips`` and included in subsequent deduplication.
    """
    staged_table = warehouse.table("stg_trips")
    invalid_table = warehouse.table("invalid_trips")
    if not staged_table.current and not invalid_table.current:
        staged_table.replace(stage_stored_trips(batch.rows), markers)
        invalid_table.append(_get_latest_invalid_records(batch.rows))
        return

    if state_in_sync:
        keys = batch.returning_keys()
        existing_df = keys.pick_from(
            staged_table.read(keys.days).unionByName(invalid_table.read(keys.days))
        )
    else:
        # Right after a change of writer or a restart, the tables may be ahead of the state.
        keys = TripKeys(batch.rows)
        existing_df = keys.fetch_from(staged_table.current).unionByName(
            keys.fetch_from(invalid_table.current)
        )
    changes_df = materialize(get_changed_records(existing_df, added=batch.rows))
    # This order makes a failure between the writes safe: the replay restores the invalid records.
    apply_changes(staged_table, changes_df, markers)
    invalid_table.append(select_change_image(changes_df, "after").filter(~is_valid()))


def build_staging_flow(
    warehouse: Warehouse,
    trips_df: DataFrame,
    job_name: str,
    then: Callable[[], None] = lambda: None,
) -> Flow:
    """Build a flow that updates ``stg_trips`` and calls ``then`` after each batch.

    Each batch reads only the date partitions in which its keys were last seen.
    """
    state_store = KeyStateStore(warehouse, job_name)
    staged_table = warehouse.table("stg_trips")
    epoch_key = f"{state_store.name}-since"
    # The version since which this stream has been the table's only writer.
    epoch = staged_table.marks.get(epoch_key, staged_table.version)
    if epoch_key not in staged_table.marks:
        _bootstrap_state(warehouse, state_store, epoch)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_in_sync = (
            warehouse.table("stg_trips").marks.get(state_store.name, batch_id)
            < batch_id
        )
        # Version 0: the table no longer reflects the raw trips, and a batch update must rebuild it.
        markers = {"bronze_trips": 0, state_store.name: batch_id, epoch_key: epoch}
        _merge_trip_batch(
            warehouse,
            materialize_stateful_batch(batch_df, warehouse.spark),
            markers,
            state_in_sync,
        )
        then()

    return Flow(
        state_store.attach(select_staging_columns(trips_df), epoch),
        state_store.checkpoint,
        process_batch,
    )


def stage_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    window: DayRange = LOAD_WINDOW,
    every: str | None = None,
) -> None:
    """Update ``stg_trips`` directly from the feed, including corrections and late-arriving rows."""
    run_flows(
        build_staging_flow(warehouse, feed.filter(starts_in(window)), "trip_staging"),
        every=every,
    )
