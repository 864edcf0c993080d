"""Synthetic input tables consisting mostly of edge cases.

Values are drawn from short lists so that records with the same key tie on many columns.
"""

import random
from datetime import date, datetime, time, timedelta
from math import inf, nan

from fareweather.schemas import (
    CENSUS_TRACTS,
    COORDINATES,
    MONEY_COLUMNS,
    ROUTE_COLUMNS,
    WEATHER_MEASURES,
)
from tests.samples import CODES, make_response, make_response_body, make_trip, weather

DAYS = [date(2023, 10, 18) + timedelta(days=offset) for offset in range(20)]

_EDGE_CASE_KEYS = [None, None, "", "0" * 40, "k1 ", "K1", "～", "\U0001f695"]
_EDGE_CASE_START_TIMES = [
    None,
    datetime(2000, 1, 1),
    datetime(2023, 5, 31, 23, 59, 59),
    datetime(2023, 6, 1),
    datetime(2023, 11, 30, 23, 45),
    datetime(2023, 12, 1),
    datetime(2023, 12, 31, 23, 45),
    datetime(2024, 1, 1),
]
_TRIP_VALUES = {
    "taxi_id": ["terminal"] * 4 + ["a", "A", "b", "", None, "～", "\U0001f695"],
    "trip_seconds": [*range(241, 1500, 37), 1, 86_399, 4_000_000_000, None, 0, -60],
    "trip_miles": [0.4, 1.0, 1.005, 2.675, 3.0, 7.5, 10.0] * 4
    + [0.0, -0.0, None, nan, -1.0],
    "fare": [3.25, 9.5, 30.0, 0.0, -4.0, None, nan],
    "tips": [0.0, 2.0, None, inf],
    "tolls": [0.0, None],
    "extras": [0.0, 1.5],
    "trip_total": [1.005, 2.675, -1.005, 11.5, 13.0, 9_999_999.99, None] * 20
    + [nan, inf, -inf],
    "payment_type": ["Cash", "cash", None],
    "company": ["Café Cabs", "Café Cabs", "CABS ", "", None],
    "pickup_location": ["POINT (1 2)", None],
    **dict.fromkeys(ROUTE_COLUMNS, [8, 8, 8, 32, -1, None]),
    **dict.fromkeys(COORDINATES, [46.5] * 8 + [46.6, 0.0, -0.0, nan, None]),
    **dict.fromkeys(CENSUS_TRACTS, [99_407_640_200, None]),
}


def _make_feed(rng: random.Random) -> list[dict]:
    def make_random_trip(key: str | None) -> dict:
        start = datetime.combine(rng.choice(DAYS), time(rng.choice([0, 8, 9, 23]), 45))
        start = rng.choice(_EDGE_CASE_START_TIMES) if rng.random() < 0.06 else start
        elapsed_minutes = rng.choice([0, 15, 15, 30, 60, 180, 1500, -15, None])
        publish_delay = timedelta(hours=rng.choice([30, 336, 337, 900]))
        return make_trip(
            key,
            start,
            trip_end_timestamp=(
                None
                if None in (start, elapsed_minutes)
                else start + timedelta(minutes=elapsed_minutes)
            ),
            published_at=datetime.combine(rng.choice(DAYS[::7]), time(8, 45))
            + publish_delay,
            **{column: rng.choice(values) for column, values in _TRIP_VALUES.items()},
        )

    rows = [make_random_trip(f"k{i}") for i in range(600)]
    rows += [
        make_random_trip(key)
        for key in _EDGE_CASE_KEYS * 4 + [f"k{i}" for i in range(60)]
    ]
    rows += [make_random_trip("hot") for _ in range(450)]
    rows.append({**make_random_trip("far"), "trip_seconds": 60, "trip_miles": inf})
    for row in rng.sample(rows, 200):
        column = rng.choice([*_TRIP_VALUES, "published_at"])
        rows.append({**row, column: make_random_trip(None)[column]})
    rng.shuffle(rows)
    return rows


def _make_bronze_trips(rng: random.Random, feed: list[dict]) -> list[dict]:
    rows = rng.sample(feed, len(feed) * 3 // 4)
    rows += [{**row, "fare": 1.0} for row in rows[:10]]
    rows += [{**row, "unique_key": f"withdrawn{i}"} for i, row in enumerate(rows[:10])]
    return [
        {
            **row,
            **{column: row[column] and str(row[column]) for column in CENSUS_TRACTS},
        }
        for row in rows
    ]


def _make_weather_row(rng: random.Random, day: date | None, **overrides) -> dict:
    sample_values = [-3.5, -0.0, 0.0, 4.2, 11.0, 30.0, 41.5]
    measures = {
        column: rng.choice(sample_values * 2 + [None]) for column in WEATHER_MEASURES
    }
    for column in ("precipitation_sum_mm", "rain_sum_mm", "snowfall_sum_cm"):
        measures[column] = rng.choice([0.0, 0.0, 0.1, 7.5] * 3 + [None])
    code = rng.choice([1, 2, 3, 99, None])
    return weather(day, weather_code=code, **measures, **overrides)


def _make_bronze_weather(rng: random.Random) -> list[dict]:
    days = [DAYS[0] - timedelta(days=3), *DAYS[:8], *DAYS[10:], DAYS[2], DAYS[3]]
    descriptions = [None, " ", "Old"]
    rows = [
        _make_weather_row(rng, day, weather_description=rng.choice(descriptions))
        for day in days
    ]
    return [*rows, rows[5], rows[5]]


def _make_weather_batches(rng: random.Random) -> list[dict]:
    days = [*DAYS[4:14], date(2024, 2, 29)]
    batches = [rng.sample(days, rng.randint(1, 4)) for _ in range(12)]
    batches += [
        [DAYS[0], None],
        [None, None],
        [DAYS[1], DAYS[2], DAYS[1]],
        [DAYS[15]] * 20,
    ]
    rng.shuffle(batches)
    return [
        _make_weather_row(rng, day, batch_id=3 * i - 5)
        for i, batch in enumerate(batches)
        for day in batch
    ]


def _make_backfill_runs() -> list[dict]:
    run_specs = [
        (0, 19, 4),
        (0, 19, None),
        (4, 4, 1),
        (9, 2, 3),
        (0, 5, 0),
        (8, 15, 2**31 - 1),
    ]
    return [
        {
            "run_id": run_id,
            "started_at": "2024-01-01",
            "start_date": DAYS[start_index],
            "end_date": DAYS[end_index],
            "chunk_days": chunk_days,
        }
        for run_id, (start_index, end_index, chunk_days) in enumerate(run_specs)
    ]


def _answers(rng: random.Random) -> list[dict]:
    chunks = [DAYS[start : start + 4] for start in (0, 4, 8, 12)]
    year_boundary = [date(2023, 12, 31), date(2024, 1, 1)]
    rows = []
    for payload_id in rng.sample(range(-20, 200), 90):
        days = [
            day.isoformat()
            for day in rng.choice([*chunks, year_boundary, *[DAYS[4:5]] * 3])
        ]
        faults = [
            {"http_status": None},
            {"http_status": 400},
            {"body": None},
            {"body": make_response_body(days)[:-1]},
            {"body": make_response_body([])},
            {"body": make_response_body(days, rain_sum=[])},
            {"body": make_response_body(days, rain_sum=["wet"] * len(days))},
            {"body": make_response_body(days * 2)},
        ]
        run_id = rng.choice([None, None, 0, 2])
        rows.append(
            make_response(
                payload_id,
                *days,
                rain=rng.choice([0, 0.0, 2.5, None]),
                job="daily" if run_id is None else "backfill",
                run_id=run_id,
                fetched_at=datetime(2024, 1, rng.randint(2, 9)),
                **(rng.choice(faults) if rng.random() < 0.35 else {}),
            )
        )
    return rows


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, skewed so that one hot key has a third of the trips."""
    rng = random.Random(seed)
    feed = _make_feed(rng)
    return {
        "source_trips": feed,
        "bronze_trips": _make_bronze_trips(rng, feed),
        "bronze_weather": _make_bronze_weather(rng),
        "weather_batches": _make_weather_batches(rng),
        "weather_payloads": _answers(rng),
        "backfill_runs": _make_backfill_runs(),
        "weather_codes": CODES,
    }


def make_boundary_value_tables() -> dict[str, list[dict]]:
    """Build input tables with values at the limits of their data types."""
    min_ts = datetime(1, 1, 2)
    max_ts = datetime(9999, 12, 31, 23, 45)
    max_long = 2**63 - 1
    trips = [
        make_trip("first", min_ts, trip_end_timestamp=max_ts, published_at=max_ts),
        make_trip("last", max_ts, trip_end_timestamp=min_ts),
        make_trip("negative", trip_seconds=-max_long - 1),
        make_trip("costly", trip_miles=1e300, **dict.fromkeys(MONEY_COLUMNS, 1e300)),
        *(
            make_trip(
                f"k{n}", trip_seconds=max_long, **dict.fromkeys(ROUTE_COLUMNS, max_long)
            )
            for n in range(8)
        ),
        make_trip(
            "brief",
            trip_seconds=1,
            trip_miles=5e-324,
            **dict.fromkeys(ROUTE_COLUMNS, max_long),
        ),
    ]
    days = [min_ts.date(), date(1582, 10, 10), date(2023, 7, 1), max_ts.date()]
    run = {"start_date": days[0], "end_date": days[-1], "chunk_days": 500_000}
    return {
        "source_trips": trips,
        "bronze_trips": trips,
        "bronze_weather": [
            weather(day, weather_code=max_long, snowfall_sum_cm=1e15) for day in days
        ],
        "weather_batches": [weather(day, batch_id=max_long) for day in days],
        "weather_payloads": [make_response(max_long, *map(str, days))],
        "backfill_runs": [{"run_id": max_long, "started_at": max_ts, **run}],
        "weather_codes": CODES,
    }
