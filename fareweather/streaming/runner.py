"""Runner for streaming queries that write to warehouse tables, one micro-batch at a time."""

import threading
from collections.abc import Callable
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fareweather.session import temporary_settings
from fareweather.sources.files import Folder
from fareweather.sources.scratch import scratch_scope
from fareweather.sources.warehouse import Warehouse

_POLL_SECONDS = 1
# Defaults the session can override: keep state on disk and upload only each batch's changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Flow(NamedTuple):
    """A streaming DataFrame, its checkpoint folder and its ``foreachBatch`` handler.

    Spark replays an unfinished batch after a restart, so ``handle`` must be idempotent.
    Every pass over a batch reads all columns of ``stream``, so drop unused columns beforehand.
    """

    stream: DataFrame
    checkpoint: Folder
    handle: Callable[[DataFrame, int], None]


def get_checkpoint_folder(warehouse: Warehouse, job_name: str) -> Folder:
    """Return a job's checkpoint folder, kept in the warehouse as the two are only valid together."""
    return Folder(warehouse.spark, f"{warehouse.root}/_streams/{job_name}")


def run_flows(*flows: Flow, every: str | None = None) -> None:
    """Process available data and return, or keep running at interval ``every`` (e.g. "5 minutes").

    Batch handlers share a lock, so flows may write to the same table. If one flow fails, all stop.
    Without ``every`` they run sequentially. No flow has a watermark: rows arrive weeks late and
    must not be dropped.
    """
    batch_lock = threading.Lock()

    def start_query(flow: Flow) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with batch_lock, scratch_scope():
                flow.handle(batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = flow.stream.writeStream.outputMode("update").trigger(**trigger)
        spark = flow.stream.sparkSession
        settings = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_STORE_SETTINGS.items()
        }
        with temporary_settings(spark, settings):
            return writer.foreachBatch(process_batch).start(
                checkpointLocation=flow.checkpoint.path
            )

    with ExitStack() as stack:
        active_queries = []
        for flow in flows:
            active_queries.append(start_query(flow))
            stack.callback(active_queries[-1].stop)
            if not every:
                active_queries[-1].awaitTermination()
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
