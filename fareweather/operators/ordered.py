"""Operators over globally ordered rows that avoid a single-partition window.

Rows are range-partitioned into slices of roughly equal size. Each slice is processed independently,
and only one summary row per slice is needed to combine the results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from fareweather.operators.joins import lookup_join
from fareweather.sources.literals import literal_table
from fareweather.sources.scratch import materialize


def _assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the range partition ID as ``_slice``, materializing it because the bounds are sampled."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )


def add_running_totals(
    df: DataFrame, order_by: str, totals: Mapping[str, str]
) -> DataFrame:
    """Add running totals of integer columns, ordered by the unique column ``order_by``.

    ``totals`` maps each output column name to the column it sums.
    """
    sliced = _assign_range_slices(df, [order_by])
    slice_sums = sliced.groupBy("_slice").agg(
        *(F.sum(column) for column in totals.values())
    )
    offsets, cumulative = [], [0] * len(totals)
    # Collects only one row per shuffle partition, regardless of input size.
    for slice_id, *subtotals in sorted(slice_sums.fillna(0).collect()):
        offsets.append((slice_id, cumulative))
        cumulative = [
            acc + subtotal for acc, subtotal in zip(cumulative, subtotals, strict=True)
        ]

    offsets_df = literal_table(
        df.sparkSession, offsets, "_slice int, _before array<bigint>"
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col("_before")[index] + F.sum(zeroifnull(column)).over(window)
        for index, (name, column) in enumerate(totals.items())
    }
    return (
        sliced.join(broadcast(offsets_df), "_slice")
        .withColumns(running_totals)
        .drop("_slice", "_before")
    )


def collapse_runs(
    df: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Run-length encode each key's ordered rows on ``value_cols``, using null-safe equality.

    ``order_by`` must be unique within a key. Returns the first row of each run, with ``run_no``
    (1-based), ``run_length`` and ``next_run``, the ``order_by`` columns of the next run's first
    row. A key may span any number of slices.
    """
    packed = df.select(
        key, struct(*order_by).alias("at"), struct(*value_cols).alias("value")
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy("at")
    ranked = _assign_range_slices(materialize(packed), [key, "at"]).select(
        "*",
        row_number().over(slice_window).alias("rank"),
        (lag("value").over(slice_window) != col("value")).alias("changed"),
    )
    boundaries = materialize(_resolve_slice_boundaries(ranked, key))

    is_first = col("rank") == 1
    candidates = ranked.filter(is_first | col("changed"))
    candidate_starts = lookup_join(candidates, boundaries, [key, "_slice"], "inner")
    run_start = struct((col("rows_before") + col("rank")).alias("position"), "at")
    runs = candidate_starts.filter(~is_first | col("opens_run")).select(
        "*",
        (col("runs_before") + row_number().over(slice_window)).alias("run_no"),
        coalesce(lead(run_start).over(slice_window), "start_after").alias("next"),
    )
    run_end = coalesce("next.position", col("key_rows") + 1)
    return runs.select(
        key,
        "at.*",
        "value.*",
        "run_no",
        (run_end - run_start["position"]).alias("run_length"),
        col("next.at").alias("next_run"),
    )


def _resolve_slice_boundaries(ranked: DataFrame, key: str) -> DataFrame:
    """Compute a new-run flag, row and run offsets, and the next run start per key and slice."""
    summaries = ranked.groupBy(key, "_slice").agg(
        count("*").alias("row_count"),
        count_if("changed").alias("changes"),
        F.min("at").alias("first_at"),
        min_by("value", "rank").alias("first_value"),
        max_by("value", "rank").alias("last_value"),
        F.min(when(col("changed"), struct("rank", "at"))).alias("first_change"),
    )
    key_window = Window.partitionBy(key).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("_slice"))
    boundaries = summaries.select(
        "*",
        (~lag("last_value").over(key_window).eqNullSafe(col("first_value"))).alias(
            "opens_run"
        ),
        zeroifnull(F.sum("row_count").over(preceding_window)).alias("rows_before"),
    )
    first_run_start = expr("""CASE
            WHEN opens_run THEN struct(rows_before + 1 AS position, first_at AS at)
            WHEN changes > 0
            THEN struct(rows_before + first_change.rank AS position, first_change.at AS at)
        END""")
    run_count = col("changes") + col("opens_run").cast("int")
    return boundaries.select(
        key,
        "_slice",
        "opens_run",
        "rows_before",
        zeroifnull(F.sum(run_count).over(preceding_window)).alias("runs_before"),
        F.sum("row_count").over(Window.partitionBy(key)).alias("key_rows"),
        F.min(first_run_start).over(following_window).alias("start_after"),
    )
