"""Cluster bootstrap variance of a mean, computed without resampling.

A resample draws m of a group's m clusters with replacement, and its mean is S / N: the sum of the
drawn totals over the sum of the drawn sizes. Writing 1/N and 1/N^2 as integrals of exp(-tN) and
t exp(-tN) makes the m independent draws factorise (Cressie, Davis, Folks and Policello, 1981):

    E[S/N]     = integral of    m a p^(m-1)                        dt
    E[(S/N)^2] = integral of t (m b p^(m-1) + m (m-1) a^2 p^(m-2)) dt

where p, a and b are the means over the clusters of exp(-t size) times 1, total and total^2. The
integrands are smooth and localised in log t, so about a hundred quadrature nodes match the limit
of infinitely many resamples.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    sequence,
)

_NODE_SPACING = 0.4
# The integrands are negligible where t N lies outside these limits.
_SMALLEST_EXPONENT, _LARGEST_EXPONENT = 1e-9, 40.0


def bootstrap_means(
    clusters: DataFrame, group_cols: Sequence[str], size: str, total: str
) -> DataFrame:
    """Return each group's ``cluster_count``, row-level ``mean`` and the ``variance`` of that mean.

    ``clusters`` has one row per cluster, such as a day, with its row count and the sum of its rows.
    """
    window = Window.partitionBy(*group_cols)
    with_group_stats = clusters.select(
        *group_cols,
        col(size).alias("size"),
        col(total).alias("total"),
        count("*").over(window).alias("m"),
        (F.sum(total).over(window) / F.sum(size).over(window)).alias("mean"),
        F.min(size).over(window).alias("smallest"),
        F.max(size).over(window).alias("largest"),
    )
    log_span = log(
        expr("largest / smallest") * (_LARGEST_EXPONENT / _SMALLEST_EXPONENT)
    )
    nodes = with_group_stats.select(
        "*", explode(sequence(lit(0), ceil(log_span / _NODE_SPACING))).alias("node")
    ).selectExpr(
        *group_cols,
        "m",
        "mean",
        f"{_LARGEST_EXPONENT}D / (m * smallest) * exp(-{_NODE_SPACING}D * node) AS t",
        "exp(-t * size) AS decay",
        # Centring preserves the variance and avoids catastrophic cancellation of its two terms.
        "total - mean * size AS excess",
    )
    integrands = nodes.groupBy(*group_cols, "m", "mean", "t").agg(
        expr("avg(decay) AS p"),
        expr("avg(decay * excess) AS a"),
        expr("avg(decay * excess * excess) AS b"),
    )
    first_moment = expr("sum(t * m * a * pow(p, m - 1))") * _NODE_SPACING
    second_moment = (
        expr("sum(t * t * m * (b * p + (m - 1) * a * a) * pow(p, m - 2))")
        * _NODE_SPACING
    )
    return integrands.groupBy(*group_cols, col("m").alias("cluster_count"), "mean").agg(
        greatest(second_moment - first_moment * first_moment, lit(0.0)).alias(
            "variance"
        )
    )
