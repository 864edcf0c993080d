"""Unit tests for the staging and mart transformations, using small input datasets."""

from datetime import date
from math import nan

import pytest

from fareweather.plans.marts import daily_mart, daily_mart_from_staging, join_weather
from fareweather.plans.staging import get_rejected_trips, stage_trips, stage_weather
from fareweather.schemas import ROUTE_COLUMNS
from fareweather.sources.raw import RawTables
from tests.compare import assert_same_rows
from tests.samples import CODES, make_df, make_trip, weather


def _staged_weather(spark, rows):
    return stage_weather(
        make_df(spark, "bronze_weather", rows), make_df(spark, "weather_codes", CODES)
    )


def test_staging_keeps_latest_record_before_validating(spark):
    later_start = "2023-07-02 08:00"
    rows = [
        make_trip("corrected", fare=9.0),
        make_trip("corrected", later_start, fare=1.0),
        make_trip("corrected", None, fare=9.0),
        make_trip("broken later"),
        make_trip("broken later", later_start, trip_seconds=0),
        *(make_trip("tie", fare=fare) for fare in (None, 5.0, nan)),
        make_trip("Tie", fare=2.0, trip_miles=0.0),
        make_trip(None, fare=3.0),
        make_trip(None, later_start, fare=4.0),
        make_trip("no distance", trip_miles=nan),
    ]
    trips_df = make_df(spark, "bronze_trips", rows)
    assert_same_rows(
        stage_trips(trips_df).select("unique_key", "fare"),
        [("corrected", 1.0), ("tie", nan), ("Tie", 2.0), (None, 4.0)],
    )
    assert dict(get_rejected_trips(trips_df).groupBy("reason").count().collect()) == {
        "superseded": 6,
        "seconds_not_positive": 1,
        "miles_missing": 1,
    }


@pytest.mark.parametrize("columns", [(), ROUTE_COLUMNS, ("trip_total",), ("company",)])
def test_column_pruning_does_not_change_staged_records(spark, odd_dir, columns):
    trips_df = RawTables(spark, odd_dir).read("bronze_trips")
    pruned_df = stage_trips(trips_df.repartition(5), columns)
    assert_same_rows(pruned_df, stage_trips(trips_df).select(pruned_df.columns))


def test_weather_description_falls_back_from_lookup_to_source_to_unknown(spark):
    rows = [
        weather("2023-07-01"),
        weather("2023-07-01", weather_code=99),
        weather("2023-07-02", weather_code=99, weather_description=" "),
        weather("2023-07-03", weather_code=None, weather_description=None),
    ]
    assert_same_rows(
        _staged_weather(spark, rows).select("weather_description", "weather_category"),
        [
            ("Sun, all day", "Fair"),
            ("As loaded", "Other"),
            (" ", "Other"),
            ("Unknown", "Other"),
        ],
    )


def test_weather_join_fans_out_matches_and_keeps_unmatched_trips(spark):
    start_times = ["2023-07-01 23:45", "2023-07-02 00:00", "2023-07-03 08:00", None]
    rows = [
        make_trip(f"k{i}", start, trip_seconds=100)
        for i, start in enumerate(start_times)
    ]
    trips_df = stage_trips(make_df(spark, "bronze_trips", rows))
    days = ["2023-07-01", "2023-07-01", "2023-07-02", "2023-07-09"]
    weather_df = _staged_weather(
        spark, [*map(weather, days), weather("2023-07-02", weather_code=2)]
    )

    mart_df = daily_mart(join_weather(trips_df, weather_df))
    assert_same_rows(
        mart_df.select(
            "trip_date", "weather_category", "trip_count", "avg_duration_minutes"
        ),
        [
            (date(2023, 7, 1), "Fair", 2, 1.67),
            (date(2023, 7, 2), "Fair", 1, 1.67),
            (date(2023, 7, 2), "Wet", 1, 1.67),
            (date(2023, 7, 3), None, 1, 1.67),
            (None, None, 1, 1.67),
        ],
    )
    assert_same_rows(daily_mart_from_staging(trips_df, weather_df), mart_df)
