"""Two-way fixed effects model that separates day effects from group (e.g. route) effects."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, collect_list, count, expr, lit, struct

from fareweather.functions.numeric import doubles
from fareweather.operators.joins import lookup_join
from fareweather.sources.literals import literal_table
from fareweather.sources.scratch import materialize

# Convergence tolerance for each day's residual, normalized by that day's row count.
_TOLERANCE = 1e-12


def fit_day_effects(
    df: DataFrame, date_col: str, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Fit ``value = group effect + day effect`` and return ``row_count`` and ``effect`` per day.

    The fit minimizes the squared residuals plus the squared day effects, which makes the day
    effects unique and their sum zero. Group effects are eliminated, and the remaining system is
    solved by conjugate gradients, with one pass over the (group, day) counts per iteration. Only
    vectors with one value per day are collected to the driver, so the date range bounds their size.
    """
    spark = df.sparkSession
    group_day_stats = materialize(
        df.groupBy(*group_cols, date_col).agg(
            count("*").alias("n"), F.sum(value_col).alias("total")
        )
    )
    daily_stats = sorted(
        group_day_stats.groupBy(date_col).agg(F.sum("n"), F.sum("total")).collect()
    )
    schema = f"{date_col} date, row_count bigint, effect double"
    if not daily_stats:
        return literal_table(spark, [], schema)
    dates, counts, totals = zip(*daily_stats, strict=True)

    date_index = literal_table(spark, enumerate(dates), f"slot int, {date_col} date")
    group_stats = materialize(
        lookup_join(group_day_stats, date_index, [date_col], "inner")
        .groupBy(*group_cols)
        .agg(
            collect_list(struct("slot", "n")).alias("cells"),
            F.sum("n").alias("group_rows"),
            F.sum("total").alias("group_total"),
        )
    )

    def sum_group_means(group_totals: DataFrame) -> np.ndarray:
        """Sum the group means for each day, weighted by each group's row count on that day."""
        means = group_totals.selectExpr(
            "group_total / group_rows AS mean", "cells"
        ).selectExpr("mean", "inline(cells)")
        sums = means.groupBy("slot").agg(expr("sum(n * mean)")).collect()
        return np.array([weighted_sum for _, weighted_sum in sorted(sums)])

    diagonal = np.array(counts) + 1.0

    def matvec(effects: np.ndarray) -> np.ndarray:
        total = aggregate(
            "cells",
            lit(0.0),
            lambda acc, cell: acc + cell.n * doubles(effects)[cell.slot],
        )
        return diagonal * effects - sum_group_means(
            group_stats.withColumn("group_total", total)
        )

    effects = _solve_conjugate_gradient(
        matvec, np.array(totals) - sum_group_means(group_stats), diagonal
    )
    return literal_table(
        spark, zip(dates, counts, effects.tolist(), strict=True), schema
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve by conjugate gradients in the zero-sum subspace, preconditioned by ``diagonal``."""
    solution = np.zeros_like(rhs)
    direction = np.zeros_like(rhs)
    residual, prev_rho = rhs - rhs.mean(), 1.0
    for _ in range(10 * len(rhs) + 10):
        scaled_residual = residual / diagonal
        if np.abs(scaled_residual).max() <= _TOLERANCE:
            return solution
        scaled_residual -= scaled_residual.mean()
        rho = residual @ scaled_residual
        direction = scaled_residual + rho / prev_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution += step_size * direction
        residual -= step_size * (product - product.mean())
        prev_rho = rho
    raise ArithmeticError("the day effects did not converge")
