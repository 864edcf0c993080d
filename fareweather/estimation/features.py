"""Features for the duration models. Every feature is finite and bounded for any input row."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    hour,
    isnotnull,
    lit,
    log,
    log1p,
    sqrt,
    weekday,
    when,
    zeroifnull,
)

from fareweather.functions.numeric import clamp
from fareweather.operators.joins import lookup_join
from fareweather.plans.marts import key_by_trip_date
from fareweather.schemas import WEATHER_MEASURES

_MILES_PER_DEGREE = 69.1
# Approximate ratio of road distance to straight-line distance.
_DETOUR_FACTOR = 1.3

type Range = tuple[float, float]


@dataclass(frozen=True)
class PlausibleRanges:
    """Valid ranges for model inputs.

    Out-of-range meter readings are errors and are treated as missing, but the trip is kept.
    Out-of-range weather measures are clamped to the nearest bound.
    """

    miles: Range = (0.05, 100.0)
    fare: Range = (1.0, 500.0)
    rain_mm: Range = (0.0, 200.0)
    snow_cm: Range = (0.0, 100.0)
    wind_kmh: Range = (0.0, 150.0)
    temperature_c: Range = (-50.0, 50.0)


@dataclass(frozen=True)
class Features:
    """Named model features: ``numbers`` get one coefficient each, the others one per value.

    ``levels`` are integer codes in ``[0, sizes[name])``. ``categories`` can take any value.
    """

    numbers: dict[str, Column] = field(default_factory=dict)
    levels: dict[str, Column] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    categories: dict[str, Column] = field(default_factory=dict)

    def __or__(self, other: "Features") -> "Features":
        return Features(
            self.numbers | other.numbers,
            self.levels | other.levels,
            self.sizes | other.sizes,
            self.categories | other.categories,
        )

    def columns(self) -> list[Column]:
        features = self.numbers | self.levels | self.categories
        return [value.alias(name) for name, value in features.items()]


def spline_features(name: str, value: Column, knots: Sequence[float] = ()) -> Features:
    """Build a linear spline basis for ``value`` at the given knots, plus a null indicator."""
    terms = {
        f"{name}_slope": zeroifnull(value),
        f"{name}_unknown": value.isNull().cast("int"),
    }
    for index, knot in enumerate(knots):
        terms[f"{name}_bend_{index}"] = greatest(value - knot, lit(0.0))
    return Features(terms)


def categorical_features(name: str, value: Column, num_levels: int) -> Features:
    """Encode an integer in ``[0, num_levels)`` as categorical, with an extra level for null."""
    code = coalesce(value.cast("int"), lit(num_levels))
    return Features(
        levels={f"{name}_level": code}, sizes={f"{name}_level": num_levels + 1}
    )


def _null_if_out_of_range(value: Column, bounds: Range) -> Column:
    return when(value.between(*bounds), value)


def distance(ranges: PlausibleRanges) -> Features:
    """Build features from the metered distance, falling back to an estimate from coordinates."""
    dy = col("dropoff_latitude") - col("pickup_latitude")
    dx = expr("(dropoff_longitude - pickup_longitude) * cos(radians(pickup_latitude))")
    estimated = sqrt(dy * dy + dx * dx) * (_MILES_PER_DEGREE * _DETOUR_FACTOR)
    metered = _null_if_out_of_range(col("trip_miles"), ranges.miles)
    miles = coalesce(metered, _null_if_out_of_range(estimated, ranges.miles))
    unmetered = when(metered.isNull(), estimated < ranges.miles[0])
    return spline_features(
        "distance", log(miles), knots=(0, 1, 2, 3)
    ) | categorical_features("unmetered", unmetered, 2)


def fare(ranges: PlausibleRanges) -> Features:
    """Build log-fare features. The metered fare reflects both distance and time."""
    return spline_features(
        "fare", log(_null_if_out_of_range(col("fare"), ranges.fare)), knots=(2, 3, 4)
    )


def location_features() -> Features:
    """Build categorical features for the pickup and drop-off districts."""
    pickup = col("pickup_community_area")
    dropoff = col("dropoff_community_area")
    return Features(categories={"pickup": pickup, "dropoff": dropoff})


def time_of_week_features() -> Features:
    """Encode the hour of day, with separate levels for weekdays and weekends."""
    is_weekend = (weekday("trip_date") >= 5).cast("int")
    return categorical_features(
        "hour", hour("trip_start_timestamp") + 24 * is_weekend, 48
    )


def _clamp_nullable(measure: str, bounds: Range) -> Column:
    return when(isnotnull(measure), clamp(col(measure), *bounds))


def rain_features(ranges: PlausibleRanges) -> Features:
    """Build daily rainfall features, log-scaled because the first millimetres matter most."""
    return spline_features(
        "rain", log1p(_clamp_nullable("rain_sum_mm", ranges.rain_mm))
    )


def snow_features(ranges: PlausibleRanges) -> Features:
    """Build daily snowfall features, log-scaled because the first centimetres matter most."""
    return spline_features(
        "snow", log1p(_clamp_nullable("snowfall_sum_cm", ranges.snow_cm))
    )


def wind_and_temperature_features(ranges: PlausibleRanges) -> Features:
    """Build approximately standardized features for daily peak wind and mean temperature."""
    wind = (_clamp_nullable("wind_speed_10m_max_kmh", ranges.wind_kmh) - 20) / 10
    temperature = (
        _clamp_nullable("temperature_2m_mean_c", ranges.temperature_c) - 15
    ) / 10
    return spline_features("wind", wind) | spline_features("warmth", temperature)


def aggregate_daily_weather(weather: DataFrame) -> DataFrame:
    """Deduplicate weather to one row per ``trip_date``, taking the maximum of each measure."""
    max_exprs = (F.max(name).alias(name) for name in WEATHER_MEASURES)
    return key_by_trip_date(weather).groupBy("trip_date").agg(*max_exprs)


def with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join daily weather measures to trips, keeping exactly one row per trip."""
    return lookup_join(trips, aggregate_daily_weather(weather), ["trip_date"], "left")
