"""Exact order statistics."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum, when

from fareweather.functions.numeric import ceil_div
from fareweather.operators.joins import equi_join

# Maps a group's size n to a 1-based position in its sorted values.
Rank = Callable[[Column], Column]

# Each log-scale band spans 2% in value, so a few thousand cover the full bigint range.
_BAND_WIDTH = 0.02


def nearest_rank(percent: int) -> Rank:
    """Return a ``Rank`` for the nearest-rank percentile, ``ceil(n * percent / 100)``."""
    return lambda n: ceil_div(n * percent, 100)


def values_at_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return each group's ``row_count`` and its value at each rank, in columns named by ``ranks``.

    Avoids sorting whole groups. Value counts are partially aggregated before the shuffle and binned
    into narrow bands, and only the bands containing a requested rank are searched.
    """
    band = floor(
        signum(value_col) * log1p(F.abs(col(value_col).cast("double"))) / _BAND_WIDTH
    )
    histogram = df.groupBy(*group_cols, value_col).count().withColumn("band", band)
    band_keys = [*group_cols, "band"]
    group_window = Window.partitionBy(*group_cols)
    positions = {name: rank(col("row_count")) for name, rank in ranks.items()}

    offset, band_size = col("before"), col("size")
    contains_rank = (
        pos.between(offset + 1, offset + band_size) for pos in positions.values()
    )
    bands = (
        histogram.groupBy(*band_keys)
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "before", F.sum(band_size).over(group_window.orderBy("band")) - band_size
        )
        .withColumn("row_count", F.sum(band_size).over(group_window))
        .filter(reduce(operator.or_, contains_rank))
    )

    cumulative_count = offset + F.sum("count").over(
        Window.partitionBy(*band_keys).orderBy(value_col)
    )
    rank_aggs = (
        F.min(when(col("reached") >= pos, col(value_col))).alias(name)
        for name, pos in positions.items()
    )
    return (
        equi_join(histogram, bands, band_keys, "inner", nulls_match=True)
        .withColumn("reached", cumulative_count)
        .groupBy(*group_cols, "row_count")
        .agg(*rank_aggs)
    )


def medians(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return ``row_count`` and ``median`` per group, averaging the middle two for even counts."""
    middle_ranks = {
        "lower": lambda n: ceil_div(n, 2),
        "upper": lambda n: ceil_div(n + 1, 2),
    }
    return values_at_ranks(df, group_cols, value_col, middle_ranks).select(
        *group_cols, "row_count", ((col("lower") + col("upper")) / 2).alias("median")
    )
