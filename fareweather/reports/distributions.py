"""Trip duration distributions and outliers, since a few faulty meters can distort the mean."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from fareweather.functions.trips import has_route
from fareweather.operators.clipping import sigma_clip
from fareweather.operators.joins import lookup_join
from fareweather.operators.quantiles import nearest_rank, values_at_ranks
from fareweather.operators.sampling import stratified_sample
from fareweather.schemas import ROUTE_COLUMNS
from fareweather.sources.scratch import materialize

PERCENTILES = (50, 90, 99)


def percentiles_by_category(joined: DataFrame) -> DataFrame:
    """Compute exact duration percentiles per weather category (nearest rank, no interpolation)."""
    ranks = {f"p{percent}_minutes": nearest_rank(percent) for percent in PERCENTILES}
    percentiles = values_at_ranks(
        joined, ["weather_category"], "duration_minutes", ranks
    )
    return percentiles.withColumnRenamed("row_count", "trip_count")


def route_outliers(trips: DataFrame, min_trips: int = 8) -> DataFrame:
    """Find trips whose duration is more than 1.5 * IQR outside their route's quartiles."""
    trips_with_route = materialize(
        trips.filter(has_route()).select(
            "unique_key", "trip_date", *ROUTE_COLUMNS, "trip_seconds"
        )
    )
    ranks = {"q1_seconds": nearest_rank(25), "q3_seconds": nearest_rank(75)}
    quartiles = values_at_ranks(trips_with_route, ROUTE_COLUMNS, "trip_seconds", ranks)
    eligible_routes = materialize(
        quartiles.filter(col("row_count") >= min_trips).drop("row_count")
    )

    seconds = col("trip_seconds")
    q1 = col("q1_seconds")
    q3 = col("q3_seconds")
    threshold = expr("1.5 * (q3_seconds - q1_seconds)")
    outlier_side = when(seconds - q3 > threshold, "long").when(
        q1 - seconds > threshold, "short"
    )
    return (
        lookup_join(trips_with_route, eligible_routes, ROUTE_COLUMNS, "inner")
        .select(*trips_with_route.columns, q1, q3, outlier_side.alias("side"))
        .filter(isnotnull("side"))
    )


def clipped_daily_means(trips: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute daily mean duration after sigma clipping until no outliers remain."""
    return sigma_clip(trips, "trip_date", "trip_seconds", num_stddevs).selectExpr(
        "trip_date",
        "row_count AS trip_count",
        "kept_count",
        "passes AS rounds",
        "kept_mean / 60 AS clipped_avg_minutes",
    )


def daily_sample(trips: DataFrame, downsample_factor: int = 100) -> DataFrame:
    """Return a deterministic, weighted sample of trips, stratified so every day is represented."""
    chart_data = trips.select(
        "unique_key", "trip_date", "trip_seconds", "trip_miles", "trip_total"
    )
    return stratified_sample(
        materialize(chart_data), "trip_date", "unique_key", downsample_factor
    )
