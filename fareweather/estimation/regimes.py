"""K-means clustering of days into weather regimes, an alternative to weather code categories."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    lit,
    stddev_pop,
    struct,
    transform,
    when,
    zip_with,
)

from fareweather.functions.numeric import doubles, has_multiple_values
from fareweather.reports.charts import daily_duration
from fareweather.sources.scratch import materialize

log = logging.getLogger(__name__)

MEASURES = (
    "temperature_2m_mean_c",
    "precipitation_sum_mm",
    "snowfall_sum_cm",
    "wind_speed_10m_max_kmh",
)

# K-means can converge to a poor local optimum. Try up to this many initializations, stopping early
# once the within-cluster share of the variance is at or below this ratio.
_NUM_INITS = 8
_EARLY_STOP_VARIANCE_RATIO = 0.45
# If even the best run exceeds this ratio, the clusters are poorly separated.
_POOR_FIT_VARIANCE_RATIO = 0.55
# Initial centroids are sampled per partition, so fixed partitioning makes them reproducible.
_NUM_PARTITIONS = 4
# Distances below this, in standard deviations, are treated as rounding error.
_DISTANCE_TOLERANCE = 1e-12


def cluster_weather_regimes(
    trips: DataFrame, weather: DataFrame, num_clusters: int = 5
) -> DataFrame:
    """Return the cluster, trip count and mean duration of each day with trips and complete weather.

    No cluster is empty if there are enough distinct points. A poor fit logs a warning.
    """
    days = materialize(
        daily_duration(trips, weather, MEASURES).dropna(subset=list(MEASURES))
    )
    moment_exprs = (
        struct(avg(m), when(has_multiple_values(col(m)), stddev_pop(m)))
        for m in MEASURES
    )
    summary = days.agg(count("*"), count_distinct(*MEASURES), *moment_exprs)
    day_count, distinct_count, *moments = summary.first()
    standardized = [
        (col(measure) - mean) / stddev
        for measure, (mean, stddev) in zip(MEASURES, moments, strict=True)
        if stddev
    ]
    if standardized:
        points = days.withColumn("point", array(*standardized))
        partitioned = points.repartition(
            _NUM_PARTITIONS, "trip_date"
        ).sortWithinPartitions("trip_date")
        centroids = _find_best_centroids(
            partitioned,
            min(num_clusters, distinct_count),
            day_count * len(standardized),
        )
        clustered = points.withColumn(
            "cluster_id", _nearest_centroid(centroids)["number"]
        )
    else:
        clustered = days.withColumn("cluster_id", lit(0))
    return clustered.select(
        "trip_date", "cluster_id", "trip_count", "avg_duration_minutes"
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the squared ``distance`` and index (``number``) of each point's nearest centroid."""

    def distance_with_index(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("point", centroid, lambda x, y: F.pow(x - y, 2))
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("distance"), index.alias("number"))

    return array_min(transform(array(*map(doubles, centroids)), distance_with_index))


def _run_kmeans(points: DataFrame, centroids: list, k: int) -> tuple[float, list]:
    """Run k-means to convergence and return the within-cluster sum of squares and the centroids.

    An empty cluster is reseeded with the point farthest from its assigned centroid.
    """
    mean = array(*(avg(col("point")[axis]) for axis in range(len(centroids[0]))))
    farthest = F.max(struct("nearest.distance", "point"))
    while True:
        cluster_stats = sorted(
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.number")
            .agg(mean, F.sum("nearest.distance"), farthest)
            .collect()
        )
        _, means, costs, outliers = zip(*cluster_stats, strict=True)
        if len(means) < k and max(outliers).distance > _DISTANCE_TOLERANCE**2:
            centroids = [*means, max(outliers).point]
        elif len(means) == len(centroids) and np.allclose(
            means, centroids, 0, _DISTANCE_TOLERANCE
        ):
            return sum(costs), centroids
        else:
            centroids = list(means)


def _find_best_centroids(points: DataFrame, k: int, total_sum_squares: float) -> list:
    vectors = points.withColumn("features", array_to_vector("point"))
    runs = []
    for seed in range(_NUM_INITS):
        model = KMeans(k=k, seed=seed, tol=0, maxIter=1_000).fit(vectors)
        runs.append(
            _run_kmeans(
                points, [centroid.tolist() for centroid in model.clusterCenters()], k
            )
        )
        best_cost, centroids = min(runs)
        if best_cost <= _EARLY_STOP_VARIANCE_RATIO * total_sum_squares:
            break
    if best_cost > _POOR_FIT_VARIANCE_RATIO * total_sum_squares:
        log.warning(
            "no clear regimes: %.0f%% of variance is left",
            100 * best_cost / total_sum_squares,
        )
    return centroids
