"""Like-for-like comparisons of trips under different weather."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, isnotnull, weekday, when

from fareweather.functions.numeric import is_finite
from fareweather.functions.trips import duration_hundredths, has_route
from fareweather.operators.quantiles import medians
from fareweather.plans.marts import aggregate_daily_totals_with_weather
from fareweather.reports.measures import avg_duration, is_wet, trip_count
from fareweather.schemas import ROUTE_COLUMNS

DISTANCE_BANDS_MILES = (0, 1, 3, 10)


def wet_and_dry_by_hour(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare mean duration on wet and dry days for each hour of the week."""
    hour = F.hour("trip_start_timestamp").alias("start_hour")
    wet = is_wet()
    return (
        aggregate_daily_totals_with_weather(trips, weather, hour)
        .filter(wet.isNotNull())
        .groupBy((weekday("trip_date") + 1).alias("iso_weekday"), "start_hour")
        .agg(
            trip_count(wet).alias("wet_trips"),
            trip_count(~wet).alias("dry_trips"),
            avg_duration(wet).alias("wet_avg_minutes"),
            avg_duration(~wet).alias("dry_avg_minutes"),
        )
        .withColumn("wet_to_dry", col("wet_avg_minutes") / col("dry_avg_minutes"))
    )


def wet_and_dry_by_route(joined: DataFrame) -> DataFrame:
    """Compare exact median duration on wet and dry days for each route that has both."""
    labeled_trips = joined.withColumn("wet", is_wet()).filter(
        has_route() & isnotnull("wet")
    )
    return (
        medians(labeled_trips, [*ROUTE_COLUMNS, "wet"], "duration_minutes")
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            expr("max(row_count) FILTER (WHERE wet) AS wet_trips"),
            expr("max(row_count) FILTER (WHERE NOT wet) AS dry_trips"),
            expr("max(median) FILTER (WHERE wet) AS wet_median_minutes"),
            expr("max(median) FILTER (WHERE NOT wet) AS dry_median_minutes"),
        )
        .filter("wet_trips > 0 AND dry_trips > 0")
        .withColumn("wet_to_dry", col("wet_median_minutes") / col("dry_median_minutes"))
    )


def mix_adjusted_effect(joined: DataFrame) -> DataFrame:
    """Compare each weather category's durations to a dry-day baseline for the same route and hour.

    This controls for changes in trip mix that could be mistaken for slower traffic. Trips are
    pre-aggregated by route, hour and category, so busy routes do not skew the window partitions.
    """
    strata_columns = [*ROUTE_COLUMNS, "start_hour"]
    totals = (
        joined.withColumn("start_hour", F.hour("trip_start_timestamp"))
        .groupBy(
            *strata_columns,
            "weather_category",
            (col("precipitation_sum_mm") == 0).alias("dry")
        )
        .agg(
            count("*").alias("trips"), F.sum(duration_hundredths()).alias("hundredths")
        )
    )

    def sum_over_dry_days(column: str) -> Column:
        in_baseline = col("dry") & has_route()
        return F.sum(when(in_baseline, col(column))).over(
            Window.partitionBy(*strata_columns)
        )

    has_baseline = isnotnull("baseline")
    expected_minutes = F.sum(col("baseline") * col("trips")) / F.sum(
        when(has_baseline, col("trips"))
    )
    return (
        totals.withColumn(
            "baseline",
            sum_over_dry_days("hundredths") / sum_over_dry_days("trips") / 100,
        )
        .groupBy("weather_category")
        .agg(
            trip_count(),
            trip_count(has_baseline).alias("matched_trips"),
            avg_duration(has_baseline).alias("observed_minutes"),
            expected_minutes.alias("expected_minutes"),
        )
        .withColumn("duration_ratio", col("observed_minutes") / col("expected_minutes"))
    )


def speed_by_distance(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute average speed (total miles / total hours) by distance band and weather category."""
    miles = col("trip_miles")
    band = greatest(
        *(
            when(miles >= lower_bound, lower_bound)
            for lower_bound in DISTANCE_BANDS_MILES
        )
    )
    trips_with_distance = trips.filter(is_finite(miles) & (miles > 0))
    return (
        aggregate_daily_totals_with_weather(
            trips_with_distance, weather, band.alias("band_from_miles")
        )
        .groupBy("band_from_miles", "weather_category")
        .agg(
            trip_count(),
            F.sum("miles").alias("total_miles"),
            (F.sum("seconds") / 3600).alias("total_hours"),
        )
        .withColumn("miles_per_hour", col("total_miles") / col("total_hours"))
    )
