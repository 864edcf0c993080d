"""Tests that compare each query with hand-computed results on small, synthetic boundary cases."""

import math
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from fareweather.catalog import QUERIES
from tests.compare import assert_same_rows
from tests.samples import CODES, make_response, make_trip, weather, write_tables


class Case(NamedTuple):
    """Input tables and the expected ``rows`` after filtering the query result by ``where``."""

    tables: dict[str, list[dict]]
    rows: list[tuple]
    where: str = "true"


def july(day: int) -> date:
    return date(2023, 7, day)


def make_july_trip(
    key, start, minutes, miles=2.0, route=(1, 2), end=None, **overrides
) -> dict:
    """Build a trip in July 2023, with times given as "day hour:minute"."""
    return make_trip(
        key,
        start and f"2023-07-{start}",
        trip_end_timestamp=end and f"2023-07-{end}",
        trip_seconds=round(60 * minutes),
        trip_miles=miles,
        pickup_community_area=route[0],
        dropoff_community_area=route[1],
        **overrides,
    )


def make_july_weather(
    day, code, precipitation, rain, snow, wind, temperature, **overrides
) -> dict:
    return weather(
        july(day),
        weather_code=code,
        precipitation_sum_mm=precipitation,
        rain_sum_mm=rain,
        snowfall_sum_cm=snow,
        wind_speed_10m_max_kmh=wind,
        temperature_2m_mean_c=temperature,
        **overrides,
    )


# Covers a dry and a wet Monday, a Tuesday with two weather rows, a day without weather, a day
# without trips and a trip with a null start time.
MONTH_TABLES = {
    "bronze_weather": [
        make_july_weather(
            3, 1, 0.0, 0.0, 0.0, 10.0, 0.0, weather_description="Sun, all day"
        ),
        make_july_weather(10, 2, 4.0, 4.0, 0.0, 30.0, 10.0),
        make_july_weather(11, 3, 2.0, 0.0, 2.0, 30.0, -0.0),
        make_july_weather(11, 9, None, None, 3.0, None, -5.0),
        make_july_weather(20, 1, 0.0, 0.0, 0.0, 10.0, 0.0),
    ],
    "bronze_trips": [
        make_july_trip("a", "03 08:00", 10, 1.0, end="03 08:15", company="A"),
        make_july_trip("b", "03 10:15", 20, 3.0, end="03 10:30", company="A"),
        make_july_trip("c", "10 08:00", 30, 2.0, end="10 08:30", company="A"),
        make_july_trip("d", "10 08:30", 50, 0.0, (2, 1), end="10 09:00", company="a"),
        make_july_trip("e", "11 02:00", 40, 10.0, (None, 1), taxi_id="other"),
        make_july_trip(
            "f", "19 12:00", 15, 0.5, end="19 13:00", company="A", taxi_id=None
        ),
        make_july_trip("g", None, 5, 0.5, company="A", taxi_id="other"),
    ],
}
RELEASE_TIMES = [datetime(2023, 8, day) for day in (1, 8, 15)]
FEED = {
    "source_trips": [
        make_july_trip("copy", "01", 10, math.nan, published_at=RELEASE_TIMES[0]),
        make_july_trip("copy", "01", 10, math.nan, published_at=RELEASE_TIMES[0]),
        make_july_trip("tie", "26", 10, published_at=RELEASE_TIMES[0]),
        make_july_trip("tie", "27", 20, published_at=RELEASE_TIMES[1]),
        make_july_trip("tie", "27", 30, published_at=RELEASE_TIMES[1]),
        make_july_trip("once", "25", 40, published_at=RELEASE_TIMES[0]),
        make_july_trip("", "26", 20, published_at=RELEASE_TIMES[1]),
        make_july_trip(None, "26", 30, published_at=RELEASE_TIMES[0]),
        make_trip("outside", "2024-01-01", published_at=RELEASE_TIMES[2]),
    ],
    "bronze_trips": [
        make_july_trip("copy", "01", 10, math.nan),
        make_july_trip("once", "25", 40),
        make_july_trip("", "26", 21),
        make_july_trip("Tie", "26", 10),
        make_july_trip("undated", None, 10),
    ],
    "weather_payloads": [
        make_response(1, "2023-07-26", rain=1.0, fetched_at=RELEASE_TIMES[1]),
        make_response(2, "2023-07-26", rain=None, fetched_at="2023-08-08 00:01"),
        make_response(3, "2023-07-26", rain=3.0, fetched_at="2023-08-15 00:01"),
        make_response(4, "2023-07-25", fetched_at="2023-07-26", http_status=400),
    ],
}

CASES = {
    "chart_daily_duration": Case(
        MONTH_TABLES,
        [
            (july(3), 2, 15.0, 0.0, 0.0),
            (july(10), 2, 40.0, 4.0, 0.0),
            (july(11), 2, 40.0, 2.0, 3.0),
            (july(19), 1, 15.0, None, None),
            (None, 1, 5.0, None, None),
        ],
    ),
    "chart_duration_by_precipitation": Case(
        MONTH_TABLES,
        [
            (0.0, False, 1, 2, 15.0),
            (2.0, True, 1, 1, 40.0),
            (4.0, True, 1, 2, 40.0),
            (None, None, 2, 3, 20.0),
        ],
    ),
    "chart_duration_by_snowfall": Case(
        MONTH_TABLES,
        [
            (0.0, False, 2, 4, 27.5, 1.5),
            (2.0, True, 1, 1, 40.0, 10.0),
            (3.0, True, 1, 1, 40.0, 10.0),
            (None, None, 1, 2, 10.0, 0.5),
        ],
    ),
    "chart_duration_by_wind": Case(
        MONTH_TABLES, [(10.0, 1, 2, 15.0), (30.0, 2, 3, 40.0), (None, 2, 3, 20.0)]
    ),
    "chart_duration_by_temperature": Case(
        MONTH_TABLES,
        [
            (-5.0, 1, 1, 40.0),
            (0.0, 2, 3, 70 / 3),
            (10.0, 1, 2, 40.0),
            (None, 1, 2, 10.0),
        ],
    ),
    "dashboard_cube": Case(
        MONTH_TABLES,
        [
            (7, None, None, None, 8, 2, 26.25),
            (6, None, None, "A", 5, 2, 16.0),
            (6, None, None, "a", 1, 1, 50.0),
            (6, None, None, None, 2, 1, 40.0),
            (3, july(1), None, None, 7, 2, 205 / 7),
            (3, None, None, None, 1, 1, 5.0),
        ],
        "rolled_up IN (3, 6, 7)",
    ),
    "weather_condition_contrasts": Case(
        {
            "bronze_trips": [
                make_july_trip(f"{n}", f"0{n}", m)
                for n, m in enumerate((10, 20, 30, 4, 6), 1)
            ],
            "bronze_weather": [
                make_july_weather(1, 2, 1.0, 0.1, None, 30.0, 0.0),
                make_july_weather(2, 2, 1.0, 5.0, None, 29.9, 0.0),
                make_july_weather(3, 2, 1.0, 9.0, None, 29.9, 0.0),
                make_july_weather(4, 1, 0.0, 0.0, None, None, 0.0),
                make_july_weather(5, 1, 0.0, 0.0, None, None, 0.0),
            ],
        },
        [
            # The variances of the two means are 100 / 3 and 1.
            (
                "rain",
                3,
                2,
                20.0,
                5.0,
                15 / math.sqrt(103 / 3),
                103**2 / (100**2 / 2 + 3**2),
            ),
            ("snow", 0, 0, None, None, None, None),
            ("frost", 0, 5, None, 14.0, None, None),
            ("wind", 1, 2, 10.0, 25.0, None, None),
        ],
    ),
    "weather_duration_correlation": Case(
        MONTH_TABLES,
        [
            ("wind_speed_10m_max_kmh", 5, math.sqrt(0.75), 1.25, 2.5),
            ("wind_gusts_10m_max_kmh", 0, None, None, None),
        ],
        "measure_name LIKE 'wind%'",
    ),
    "duration_by_hour_wet_dry": Case(
        MONTH_TABLES,
        [
            (1, 8, 2, 1, 40.0, 10.0, 4.0),
            (1, 10, 0, 1, None, 20.0, None),
            (2, 2, 1, 0, 40.0, None, None),
        ],
    ),
    "route_wet_slowdown": Case(MONTH_TABLES, [(1, 2, 1, 2, 30.0, 15.0, 2.0)]),
    "mix_adjusted_weather_effect": Case(
        MONTH_TABLES,
        [
            ("Fair", 2, 2, 15.0, 15.0, 1.0),
            ("Wet", 2, 1, 30.0, 10.0, 3.0),
            ("Wintry", 1, 0, None, None, None),
            ("Other", 1, 0, None, None, None),
            (None, 2, 0, None, None, None),
        ],
    ),
    "speed_by_distance_and_weather": Case(
        MONTH_TABLES,
        [
            (0, None, 2, 1.0, 1 / 3, 3.0),
            (1, "Fair", 1, 1.0, 1 / 6, 6.0),
            (1, "Wet", 1, 2.0, 0.5, 4.0),
            (3, "Fair", 1, 3.0, 1 / 3, 9.0),
            (10, "Wintry", 1, 10.0, 2 / 3, 15.0),
            (10, "Other", 1, 10.0, 2 / 3, 15.0),
        ],
    ),
    "demand_and_revenue_by_weather": Case(
        {
            "bronze_weather": MONTH_TABLES["bronze_weather"],
            "bronze_trips": [
                *(
                    make_july_trip(f"{fare}", "03", 10, fare=fare, tips=1.0)
                    for fare in (10.1, 20.2, 30.35, -10.1, -20.2, -30.35)
                ),
                make_july_trip(
                    "fine", "10", 10, fare=1e-9, tips=math.inf, trip_total=1e30
                ),
                make_july_trip(
                    "tipped", "10", 10, fare=math.nan, tips=2.0, trip_total=None
                ),
            ],
        },
        [
            ("Fair", 2, 3.0, 30.0, None),
            ("Wet", 1, 2.0, 1e30, 2e9),
            ("Wintry", 1, 0.0, 0.0, None),
            ("Other", 1, 0.0, 0.0, None),
        ],
    ),
    "taxi_idle_time_by_weather": Case(
        {
            "bronze_weather": MONTH_TABLES["bronze_weather"],
            # Idle minutes after each trip: 0, 120, 121, 30 (across midnight), -1, 45 and none.
            "bronze_trips": [
                make_july_trip(None, "10 18:00", 1, end="10 18:00"),
                make_july_trip("a", "10 18:00", 1, end="10 19:00"),
                make_july_trip("b", "10 21:00", 1, end="10 21:14"),
                make_july_trip("c", "10 23:15", 1, end="10 23:45"),
                make_july_trip("d", "11 00:15", 1, end="11 01:01"),
                make_july_trip("e", "11 01:00", 1, end="11 01:15"),
                make_july_trip("f", "11 02:00", 1, end="11 02:15"),
            ],
        },
        [("Wet", 3, 1, 50.0), ("Wintry", 1, 1, 45.0), ("Other", 1, 1, 45.0)],
    ),
    "duration_percentiles_by_category": Case(
        {
            "bronze_weather": MONTH_TABLES["bronze_weather"],
            "bronze_trips": [
                make_july_trip(f"{n}", "03" if n <= 10 else None, n)
                for n in range(1, 22)
            ],
        },
        [("Fair", 10, 5.0, 9.0, 10.0), (None, 11, 16.0, 20.0, 21.0)],
    ),
    "route_duration_outliers": Case(
        # The quartiles are 10 and 14 minutes, so the outlier bounds are 4 and 20. The second route
        # has only seven trips.
        {
            "bronze_trips": [
                make_july_trip(f"{m}", "03", m) for m in (3, 10, 11, 12, 13, 14, 20, 21)
            ]
            + [
                make_july_trip(f"back {m}", "03", m, route=(2, 1))
                for m in (1, 10, 11, 12, 13, 14, 99)
            ]
        },
        [
            ("3", july(3), 1, 2, 180, 600, 840, "short"),
            ("21", july(3), 1, 2, 1260, 600, 840, "long"),
        ],
    ),
    "daily_duration_anomalies": Case(
        {
            "bronze_trips": [
                make_july_trip(f"{day}", f"{day:02}", minutes)
                for day, minutes in zip(
                    (1, 2, 3, 4, 5, 6, 7, 29, 31),
                    (9, 9, 9, 10, 11, 11, 11, 14, 5),
                    strict=True,
                )
            ]
        },
        [
            (july(1), 9.0, None, None, 0, None, None),
            (july(29), 14.0, None, None, 7, 10.0, 4.0),
            (july(31), 5.0, None, None, 6, 11.0, None),
        ],
        "day(trip_date) NOT BETWEEN 2 AND 7",
    ),
    "snow_recovery_curve": Case(
        MONTH_TABLES
        | {
            "bronze_trips": [
                *MONTH_TABLES["bronze_trips"],
                make_july_trip("h", "18", 12),
            ]
        },
        [(0, 1, 1, 40.0), (7, 1, 1, 12.0), (8, 3, 5, 25.0)],
    ),
    "weather_code_coverage": Case(
        MONTH_TABLES,
        [
            (1, True, 2, july(20), 1, 2),
            (2, True, 1, july(10), 1, 2),
            (3, True, 1, july(11), 1, 1),
            (9, False, 1, july(11), 0, 1),
        ],
    ),
    "meter_clock_agreement": Case(
        MONTH_TABLES,
        [
            ("A", 5, 1, 0, 1, 16.0, 20.0),
            ("a", 1, 0, 1, 0, 50.0, None),
            (None, 1, 1, 0, 0, 40.0, None),
        ],
    ),
    "local_day_weather_shift": Case(
        MONTH_TABLES,
        [
            ("Fair", "Fair", 2, 0, 15.0),
            ("Wet", "Wet", 2, 0, 40.0),
            ("Other", "Wet", 1, 1, 40.0),
            (None, None, 1, 0, 15.0),
        ],
    ),
    "data_tests_failures": Case(
        MONTH_TABLES
        | {
            "bronze_trips": [
                *MONTH_TABLES["bronze_trips"],
                make_july_trip(None, "03", 1),
                make_july_trip(None, "11", 1),
            ]
        },
        [
            ("bronze_trips", "unique_key", "not_null", None, 2),
            ("bronze_weather", "weather_date", "unique", "2023-07-11", 2),
            ("stg_weather", "weather_date", "unique", "2023-07-11", 2),
            ("stg_trips", "unique_key", "not_null", None, 1),
            ("stg_trips", "trip_date", "not_null", None, 1),
            ("trip_weather_joined", "unique_key", "not_null", None, 2),
            ("trip_weather_joined", "unique_key", "unique", "e", 2),
            ("trip_weather_joined", "trip_date", "not_null", None, 1),
            ("agg_trip_duration_by_weather", "trip_date", "not_null", None, 1),
        ],
    ),
    "layer_row_reconciliation": Case(
        {
            "bronze_weather": MONTH_TABLES["bronze_weather"],
            "bronze_trips": [
                *(make_july_trip("moved", day, 10) for day in ("10", "11", "11")),
                make_july_trip("spoilt", "10", 10),
                make_july_trip("spoilt", "19", 0),
                make_july_trip(None, None, 10),
            ],
        },
        [
            (july(10), 2, 2, 0, 0, 1, 0),
            (july(11), 2, 1, 0, 1, 2, 2),
            (july(19), 1, 0, 1, 0, 0, 0),
            (None, 1, 0, 0, 1, 0, 1),
        ],
    ),
    "bronze_column_profile": Case(
        {
            "bronze_trips": [
                make_july_trip(key, "31 23:59", 1, miles)
                for key, miles in zip(
                    ("a", "A", "a ", "", None),
                    (0.0, -0.0, math.nan, math.nan, None),
                    strict=True,
                )
            ]
            + [make_july_trip("a", None, 1)]
        },
        [
            (july(1), "unique_key", 5, 1, 0, 4),
            (july(1), "trip_miles", 5, 1, 2, 2),
            (None, "unique_key", 1, 0, 0, 1),
            (None, "trip_miles", 1, 0, 0, 1),
        ],
        "column_name IN ('unique_key', 'trip_miles')",
    ),
    "source_bronze_reconciliation": Case(
        FEED,
        [
            ("copy", "different", 2, 1),
            ("", "different", 1, 1),
            ("tie", "missing", 3, 0),
            ("Tie", "withdrawn", 0, 1),
        ],
    ),
    "duplicate_key_conflicts": Case(
        FEED,
        [
            ("copy", 2, 1, 1, datetime(2023, 7, 1), datetime(2023, 7, 1), 1),
            ("tie", 3, 3, 2, datetime(2023, 7, 26), datetime(2023, 7, 27), 2),
        ],
    ),
    "trips_load_by_release": Case(
        FEED,
        [
            (RELEASE_TIMES[0], 5, 1, 0, 5),
            (RELEASE_TIMES[1], 2, 1, 2, 7),
            (RELEASE_TIMES[2], 1, 1, 0, 8),
        ],
    ),
    # The four keys arrived 6, 7, 13 and 31 days after their trips.
    "feed_arrival_lag": Case(
        FEED, [(july(1), 0, 1, 0.25), (july(1), 1, 2, 0.75), (july(1), 4, 1, 1.0)]
    ),
    "daily_figures_point_in_time": Case(
        FEED,
        [
            *((as_of, july(25), 1, 40.0, None, None, None) for as_of in RELEASE_TIMES),
            (RELEASE_TIMES[0], july(26), 2, 20.0, None, None, None),
            (RELEASE_TIMES[1], july(26), 2, 25.0, 1, 1.0, "Fair"),
            (RELEASE_TIMES[2], july(26), 2, 25.0, 2, None, "Fair"),
            *(
                (as_of, july(27), 1, 30.0, None, None, None)
                for as_of in RELEASE_TIMES[1:]
            ),
        ],
    ),
    "company_name_consolidation": Case(
        {
            "bronze_trips": [
                make_july_trip(f"{i}", "03", 10, company=company, taxi_id=taxi_id)
                for i, (company, taxi_id) in enumerate(
                    [
                        ("Café Cab", "x"),
                        (" CAFÉ \t CAB", "x"),
                        ("Ｃafé Cab", "y"),
                        ("Ｃafé Cab", None),
                        ("cafe cab", "x"),
                        ("Cafe Cab", "X"),
                        ("cafe\x1fcab", "x"),
                        ("　", "x"),
                        (None, "x"),
                    ]
                )
            ]
        },
        [
            ("Café Cab", "Ｃafé Cab", 1, 3, 4, 2),
            (" CAFÉ \t CAB", "Ｃafé Cab", 1, 3, 4, 2),
            ("Ｃafé Cab", "Ｃafé Cab", 2, 3, 4, 2),
            ("cafe cab", "Cafe Cab", 1, 2, 2, 2),
            ("Cafe Cab", "Cafe Cab", 1, 2, 2, 2),
            ("cafe\x1fcab", "cafe\x1fcab", 1, 1, 1, 1),
            ("　", None, 1, 2, 2, 1),
            (None, None, 1, 2, 2, 1),
        ],
    ),
    "weather_upsert_counts": Case(
        {
            "bronze_weather": MONTH_TABLES["bronze_weather"],
            "weather_batches": [
                weather(day and july(day), batch_id=batch_id)
                for batch_id, days in enumerate(
                    [[11, 12], [13, 13, None], [13, 13], [12, 13]], 1
                )
                for day in days
            ],
        },
        [
            (1, "merged", 2, 1, 1, 2),
            (2, "null_date", 3, 0, 0, 2),
            (3, "repeated_date", 2, 0, 0, 2),
            (4, "merged", 2, 1, 1, 4),
        ],
    ),
    "weather_gap_refetch_plan": Case(
        {
            "bronze_trips": [
                make_trip("first", "2023-03-02"),
                make_trip("covered", "2023-03-03"),
            ],
            "bronze_weather": [
                weather("2023-01-05", precipitation_sum_mm=None),
                *map(weather, ("2023-03-03", "2023-03-03", "2023-12-30")),
            ],
        },
        [
            (date(2023, 1, 1), date(2023, 3, 1), 60, 0),
            (date(2023, 3, 2), date(2023, 3, 2), 1, 1),
            (date(2023, 3, 4), date(2023, 5, 2), 60, 0),
            (date(2023, 12, 29), date(2023, 12, 29), 1, 0),
            (date(2023, 12, 31), date(2023, 12, 31), 1, 0),
        ],
        "month(chunk_start) IN (1, 3, 12)",
    ),
    "backfill_resume_plan": Case(
        {
            "backfill_runs": [
                {
                    "run_id": run_id,
                    "start_date": july(start_day),
                    "end_date": july(5),
                    "chunk_days": chunk_days,
                }
                for run_id, start_day, chunk_days in [
                    (1, 1, 2),
                    (2, 1, None),
                    (3, 1, 0),
                    (4, 6, 2),
                ]
            ],
            "weather_payloads": [
                make_response(
                    1, "2023-07-01", "2023-07-02", run_id=1, http_status=None
                ),
                make_response(2, "2023-07-01", "2023-07-02", run_id=1, body="{}"),
                make_response(3, "2023-07-03", "2023-07-04", run_id=1, body="{"),
                make_response(4, "2023-07-05", run_id=2),
            ],
        },
        [
            (1, 1, july(1), july(2), 2, True),
            (1, 2, july(3), july(4), 1, False),
            (1, 3, july(5), july(5), 0, False),
            (2, 1, july(1), july(5), 0, False),
        ],
    ),
    "weather_revision_restatement": Case(
        MONTH_TABLES
        | {"weather_batches": [weather(july(day), batch_id=1) for day in (3, 11, 19)]},
        [
            ("Fair", "Fair", 1, 2, 15.0),
            ("Wet", "Wet", 1, 2, 40.0),
            ("Other", "Fair", 1, 1, 40.0),
            (None, "Fair", 1, 1, 15.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Future]:
    """Run the queries concurrently, since a single small query leaves most cores idle."""

    def run_query(name: str, input_dir: str) -> list:
        return QUERIES[name](spark, input_dir).filter(CASES[name].where).collect()

    def write_inputs(case: Case) -> str:
        return write_tables(
            tmp_path_factory.mktemp("case"), weather_codes=CODES, **case.tables
        )

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_query, name, write_inputs(case))
            for name, case in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), CASES[name].rows)
