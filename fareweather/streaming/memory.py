"""Per-key streaming state that tracks trips across micro-batches.

A streaming aggregation tracks the occurrence count and trip dates of each key, and emits state
entries only for the keys in the current batch. A batch can therefore find the relevant partitions
without scanning or shuffling the history. State never expires, since rows arrive weeks late.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
)

from fareweather.functions.trips import trip_date
from fareweather.jobs.keys import TripKeys, collect_day_set
from fareweather.operators.joins import lookup_join, estimate_size_bytes
from fareweather.plans.staging import TRIP_KEY
from fareweather.sources.files import Folder
from fareweather.sources.scratch import materialize
from fareweather.sources.warehouse import Warehouse
from fareweather.streaming.runner import get_checkpoint_folder


class StatefulBatch(NamedTuple):
    """A batch's ``rows`` and the state ``entries`` for their keys, updated with that batch."""

    rows: DataFrame
    entries: DataFrame

    def uninherited_rows(self) -> DataFrame:
        """Return the batch's rows whose key is null or was not inherited from existing data.

        Every key has a state entry, so an anti join on the inherited keys equals a semi join on
        the rest. Using the smaller set keeps a mostly duplicate feed as cheap as a mostly new one.
        """
        is_inherited = col("inherited") & isnotnull(*TRIP_KEY)
        key_bytes = estimate_size_bytes(self.entries.select(*TRIP_KEY))
        sizes = {True: 0, False: 0} | dict(
            self.entries.groupBy(is_inherited).agg(key_bytes).collect()
        )
        use_anti_join = sizes[True] <= sizes[False]
        keys_df = self.entries.filter(is_inherited == use_anti_join).select(*TRIP_KEY)
        join_type = "left_anti" if use_anti_join else "left_semi"
        return lookup_join(
            self.rows,
            keys_df,
            TRIP_KEY,
            join_type,
            nulls_match=True,
            measured_bytes=sizes[use_anti_join],
        )

    def returning_keys(self) -> TripKeys:
        """Return the batch's previously seen keys, with candidate dates for their latest record.

        The candidates are the key's latest date outside the batch and any later dates within it.
        So even a key that occurs daily, such as null, is bounded by the batch's number of dates.
        """
        batch_stats_df = self.rows.groupBy(*TRIP_KEY).agg(
            count("*").alias("own_rows"), collect_day_set(trip_date()).alias("own_days")
        )
        combined_df = batch_stats_df.unionByName(
            self.entries.filter("sightings > 1"), allowMissingColumns=True
        )
        candidates_df = (
            combined_df.groupBy(*TRIP_KEY)
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in combined_df.columns
                    if name not in TRIP_KEY
                )
            )
            .filter("sightings > own_rows")
            .withColumn("sure_day", array_max(array_except("days", "own_days")))
            .select(*TRIP_KEY, "sure_day", explode("days").alias("day"))
            .filter("sure_day IS NULL OR day >= sure_day")
        )
        return TripKeys(candidates_df, col("day"))


class KeyStateStore:
    """The per-key state of one streaming job. ``name`` is unique to its checkpoint.

    Key observations are scoped to an ``epoch``, so starting a new epoch resets the job's state.
    """

    def __init__(self, warehouse: Warehouse, job: str):
        self.checkpoint = get_checkpoint_folder(warehouse, job)
        inherited = Folder(warehouse.spark, f"{self.checkpoint.path}/inherited")
        if not inherited.holds("_name.json"):
            inherited.create_json("_name.json", f"stream-{uuid.uuid4()}")
        self.name: str = inherited.read_json("_name.json")
        self._inherited = inherited.path

    def inherit(self, trips_df: DataFrame, epoch: int = 0) -> None:
        """Seed the state with trips from outside this stream, effective from the next new batch."""
        _to_key_observations(trips_df, epoch, inherited=True).write.mode(
            "append"
        ).parquet(self._inherited)

    def attach(self, stream_df: DataFrame, epoch: int = 0) -> DataFrame:
        """Union the trips with their state entries; ``materialize_stateful_batch`` splits them."""
        observations_df = _to_key_observations(stream_df, epoch, inherited=False)
        inherited = stream_df.sparkSession.readStream.schema(
            observations_df.schema
        ).parquet(self._inherited)
        state_df = (
            observations_df.union(inherited.filter(col("epoch") == epoch))
            .groupBy(*TRIP_KEY, "epoch")
            .agg(
                count("*").alias("sightings"),
                collect_day_set(col("day")).alias("days"),
                bool_or("inherited").alias("inherited"),
            )
        )
        trips_df = stream_df.select(struct("*").alias("trip"))
        return trips_df.unionByName(state_df, allowMissingColumns=True)


def _to_key_observations(trips_df: DataFrame, epoch: int, inherited: bool) -> DataFrame:
    metadata_columns = lit(epoch).alias("epoch"), lit(inherited).alias("inherited")
    return trips_df.select(*TRIP_KEY, trip_date().alias("day"), *metadata_columns)


def materialize_stateful_batch(
    batch_df: DataFrame, spark: SparkSession
) -> StatefulBatch:
    """Materialize a batch from ``KeyStateStore.attach`` so the state is updated exactly once.

    It is read back in ``spark``. A stateful stream's own session has adaptive execution disabled,
    so writing from it would skip the rebalance by date and produce one file per task and date.
    """
    materialized_df = materialize(batch_df, reader=spark)
    return StatefulBatch(
        materialized_df.filter(isnull("sightings")).select("trip.*"),
        materialized_df.filter(isnotnull("sightings")).drop("trip"),
    )
