"""Report entry points. ``data_dir`` is a warehouse or a folder of raw tables cleaned on read."""

from pyspark.sql import DataFrame, SparkSession

from fareweather.plans.layers import open_layers
from fareweather.reports import (
    charts,
    comparisons,
    distributions,
    fleet,
    revisions,
    sketches,
    statistics,
    time_series,
)
from fareweather.schemas import COORDINATES, MONEY_COLUMNS, ROUTE_COLUMNS


def _load_staging_tables(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    layers = open_layers(spark, data_dir)
    return layers.trips(*columns), layers.weather()


def chart_daily_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration, precipitation and snowfall for each day."""
    return charts.daily_duration(*_load_staging_tables(spark, data_dir))


def chart_duration_by_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration by daily precipitation."""
    return charts.duration_by_precipitation(*_load_staging_tables(spark, data_dir))


def chart_duration_by_snowfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration and distance by daily snowfall."""
    return charts.duration_by_snowfall(*_load_staging_tables(spark, data_dir))


def chart_duration_by_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration by daily maximum wind speed."""
    return charts.duration_by(
        *_load_staging_tables(spark, data_dir), "wind_speed_10m_max_kmh"
    )


def chart_duration_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration by daily mean temperature."""
    return charts.duration_by(
        *_load_staging_tables(spark, data_dir), "temperature_2m_mean_c"
    )


def chart_duration_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration by weather category."""
    return charts.duration_by(
        *_load_staging_tables(spark, data_dir), "weather_category"
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals for every dashboard filter on month, weather category and company."""
    return charts.build_filter_cube(open_layers(spark, data_dir).joined("company"))


def dashboard_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 1% sample of trips, stratified by day, for trip-level charts."""
    return distributions.daily_sample(open_layers(spark, data_dir).trips("trip_total"))


def weather_condition_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean durations on days with and without rain, snow, frost or strong wind."""
    return statistics.condition_contrasts(open_layers(spark, data_dir).daily())


def weather_duration_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and regression line of trip duration on each weather measure."""
    return statistics.duration_correlations(*_load_staging_tables(spark, data_dir))


def duration_by_hour_wet_dry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip durations on wet and dry days by hour of the week."""
    return comparisons.wet_and_dry_by_hour(*_load_staging_tables(spark, data_dir))


def route_wet_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase in each route's typical trip duration on wet days."""
    return comparisons.wet_and_dry_by_route(
        open_layers(spark, data_dir).joined(*ROUTE_COLUMNS)
    )


def mix_adjusted_weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weather category with dry days, controlling for route and hour."""
    return comparisons.mix_adjusted_effect(
        open_layers(spark, data_dir).joined(*ROUTE_COLUMNS)
    )


def local_day_weather_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that would change weather category if joined on their local date."""
    return revisions.local_day_transitions(*_load_staging_tables(spark, data_dir))


def speed_by_distance_and_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return travel speed by trip distance and weather category."""
    return comparisons.speed_by_distance(*_load_staging_tables(spark, data_dir))


def demand_and_revenue_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, revenue and tips by weather category."""
    return fleet.demand_and_revenue(
        *_load_staging_tables(spark, data_dir, *MONEY_COLUMNS)
    )


def taxi_idle_time_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taxi idle time between trips by weather category."""
    return fleet.idle_time(*_load_staging_tables(spark, data_dir))


def duration_percentiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail duration percentiles by weather category."""
    return distributions.percentiles_by_category(open_layers(spark, data_dir).joined())


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose duration is an outlier for their route."""
    return distributions.route_outliers(
        open_layers(spark, data_dir).trips(*ROUTE_COLUMNS)
    )


def clipped_daily_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean durations with extreme meter readings clipped."""
    return distributions.clipped_daily_means(open_layers(spark, data_dir).trips())


def daily_duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each day's mean duration against the preceding four weeks."""
    return time_series.daily_anomalies(*_load_staging_tables(spark, data_dir))


def snow_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration by days since the last snowfall."""
    return time_series.snow_recovery(*_load_staging_tables(spark, data_dir))


def approx_daily_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail duration percentiles for each day."""
    return sketches.daily_duration_quantiles(open_layers(spark, data_dir).trips())


def approx_active_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active taxis per day, month and weather category."""
    return sketches.active_taxis(*_load_staging_tables(spark, data_dir))


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent point-to-point routes in each weather category."""
    return sketches.busy_routes(open_layers(spark, data_dir).joined(*COORDINATES))
