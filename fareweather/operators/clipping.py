"""Sigma clipping: iteratively remove outliers until none remain."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate, count
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, shiftright

from fareweather.operators.joins import lookup_join
from fareweather.operators.skew import get_hot_key_threshold
from fareweather.sources.literals import literal_table
from fareweather.sources.scratch import materialize

_SCHEMA = "day date, row_count bigint, kept_count bigint, passes int, kept_mean double"

# Maps (count, sum, sum of squares) to the inclusive lower and upper clipping bounds.
_BoundsFn = Callable[[int, int, int], tuple[int, int]]


def sigma_clip(df: DataFrame, day_col: str, value_col: str, n_sigma: int) -> DataFrame:
    """Clip outliers per day; return ``row_count``, ``kept_count``, ``passes`` and ``kept_mean``.

    Each pass removes values more than ``n_sigma`` population standard deviations from the mean of
    the remaining values; ``passes`` counts only passes that removed something. ``value_col`` must
    hold integers. The arithmetic is exact, so a value exactly on a bound is kept. The input is
    scanned once to build a histogram per day. If no day has too many distinct values, all passes
    for a day run within one task.
    """

    # Nested so that it is pickled by value and executors do not need the package installed.
    def compute_bounds(n: int, total: int, sum_squares: int) -> tuple[int, int]:
        scaled_margin = isqrt(n_sigma**2 * (n * sum_squares - total**2))
        return -((scaled_margin - total) // n), (total + scaled_margin) // n

    histogram = materialize(
        df.groupBy(day_col, value_col).count().toDF("day", "value", "n")
    )
    hot_keys = (
        histogram.groupBy("day")
        .count()
        .filter(f"count > {get_hot_key_threshold(df.sparkSession)}")
    )
    clip = _clip_per_group if hot_keys.isEmpty() else _clip_distributed
    return clip(histogram, compute_bounds).withColumnRenamed("day", day_col)


def _clip_per_group(histogram: DataFrame, limits: _BoundsFn) -> DataFrame:
    def clip(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        values = group["value"].to_pylist()
        counts = group["n"].to_pylist()
        moments = [
            list(
                accumulate(
                    (n * x**power for x, n in zip(values, counts, strict=True)),
                    initial=0,
                )
            )
            for power in range(3)
        ]
        start, stop = 0, len(values)
        for passes in count():
            n, total, sum_squares = (sums[stop] - sums[start] for sums in moments)
            low, high = limits(n, total, sum_squares)
            if low <= values[start] and values[stop - 1] <= high:
                return pa.table(
                    {
                        "day": group["day"].slice(0, 1),
                        "row_count": [moments[0][-1]],
                        "kept_count": [n],
                        "passes": pa.array([passes], pa.int32()),
                        "kept_mean": [total / n],
                    }
                )
            start, stop = bisect_left(values, low, start), bisect_right(
                values, high, hi=stop
            )

    return histogram.groupBy("day").applyInArrow(clip, _SCHEMA)


def _clip_distributed(histogram: DataFrame, limits: _BoundsFn) -> DataFrame:
    """Run one aggregation per pass over the unconverged days, collecting one row per day."""
    spark = histogram.sparkSession
    # Squaring a 64-bit value could overflow a decimal; products of its 32-bit halves cannot.
    split_values = histogram.withColumns(
        {"high": shiftright("value", 32), "low": pmod("value", lit(2**32))}
    )
    terms = ("1", "value", "high * high", "high * low", "low * low")
    sums = [expr(f"sum(cast(n AS decimal(38, 0)) * {term})") for term in terms]

    remaining = split_values
    row_counts = {}
    converged = []
    for passes in count():
        next_bounds = []
        daily_stats = (
            remaining.groupBy("day")
            .agg(F.min("value"), F.max("value"), *sums)
            .collect()
        )
        for day, min_value, max_value, *moments in daily_stats:
            n, total, sum_high_sq, sum_cross, sum_low_sq = map(int, moments)
            row_count = row_counts.setdefault(day, n)
            low, high = limits(
                n, total, (sum_high_sq << 64) + (sum_cross << 33) + sum_low_sq
            )
            if low <= min_value and max_value <= high:
                converged.append((day, row_count, n, passes, total / n))
            else:
                next_bounds.append((day, max(low, min_value), min(high, max_value)))
        if not next_bounds:
            return literal_table(spark, converged, _SCHEMA)
        bounds = literal_table(
            spark, next_bounds, "day date, least bigint, greatest bigint"
        )
        with_bounds = lookup_join(
            split_values, bounds, ["day"], "inner", nulls_match=True
        )
        remaining = with_bounds.filter("value BETWEEN least AND greatest")
