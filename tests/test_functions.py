"""Test column expressions against exact arithmetic in Python."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit

from fareweather.functions.days import DayRange, explode_date_chunks, is_in_days
from fareweather.functions.digests import DIGEST_COLUMNS, row_digest
from fareweather.functions.numeric import exact_mean
from fareweather.functions.trips import duration_minutes
from fareweather.sources.literals import literal_table
from tests.compare import assert_same_rows


def _round_half_up(value: Decimal, step: str) -> Decimal:
    return value.quantize(Decimal(step), ROUND_HALF_UP)


def _compute_group_means(spark, groups: list[list]) -> list:
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    df = literal_table(spark, rows, "number int, value double").repartition(3)
    return [
        mean
        for _, mean in sorted(df.groupBy("number").agg(exact_mean("value")).collect())
    ]


def test_exact_mean_matches_decimal_arithmetic(spark):
    rng = random.Random(0)
    values = [
        0.01,
        0.02,
        1.005,
        -1.005,
        2.675,
        0.1 + 0.2,
        5e-7,
        9999.99,
        1e4,
        -123456789.125,
    ]
    groups = [rng.choices(values, k=rng.randint(1, 6)) for _ in range(500)]
    expected = [
        float(
            _round_half_up(
                sum(_round_half_up(Decimal(repr(x)), "1e-6") for x in group)
                / len(group),
                "0.01",
            )
        )
        for group in groups
    ]
    assert _compute_group_means(spark, groups) == expected


def test_exact_mean_ignores_nulls_and_propagates_nan_and_infinity(spark):
    cases = [
        ([None], None),
        ([None, 1.0, 2.0], 1.5),
        ([nan, 1.0, 3.0], nan),
        ([inf, 1.0], inf),
        ([-inf, None], -inf),
        ([inf, -inf], nan),
        ([1e300, 0.0], 5e299),
    ]
    groups, expected = zip(*cases, strict=True)
    assert_same_rows(
        enumerate(_compute_group_means(spark, groups)), enumerate(expected)
    )


def test_duration_is_rounded_half_up_for_every_second_of_a_day(spark):
    trips_df = spark.range(1, 86_401).toDF("trip_seconds")
    for seconds, minutes in trips_df.select(
        "trip_seconds", duration_minutes()
    ).collect():
        assert minutes == float(_round_half_up(Decimal(seconds) / 60, "0.01"))


@pytest.mark.parametrize(
    ("last", "chunk_days", "expected"),
    [
        (7, 3, [(1, 3), (4, 6), (7, 7)]),
        (6, 3, [(1, 3), (4, 6)]),
        (1, 2**31 - 1, [(1, 1)]),
        (5, 0, []),
        (5, -2, []),
    ],
)
def test_date_chunks_cover_range_without_overlap(spark, last, chunk_days, expected):
    chunks = explode_date_chunks(
        lit(date(2023, 3, 1)), lit(date(2023, 3, last)), lit(chunk_days)
    )
    actual = spark.range(1).select(chunks).collect()
    assert [(row.chunk_start.day, row.chunk_end.day) for row in actual] == expected


def test_day_range_is_a_half_open_timestamp_interval(spark):
    in_range = [datetime(2024, 2, 1), datetime(2024, 2, 29, 23, 59, 59, 999_999)]
    out_of_range = [datetime(2024, 1, 31, 23, 59, 59), datetime(2024, 3, 1), None]
    timestamps_df = literal_table(
        spark, zip(in_range + out_of_range), "at timestamp_ntz"
    )
    filtered_df = timestamps_df.filter(
        DayRange.of_month(2024, 2).holds_instant(col("at"))
    )
    assert_same_rows(filtered_df, zip(in_range))


@pytest.mark.parametrize(
    "days", [set(), {None}, {date(2023, 1, 1)}, {date(2023, 1, 2), None}]
)
def test_is_in_days_is_null_safe(spark, days):
    all_days = [date(2023, 1, 1), date(2023, 1, 2), None]
    actual_df = literal_table(spark, zip(all_days), "day date").select(
        "day", is_in_days("day", days)
    )
    assert_same_rows(actual_df, [(day, day in days) for day in all_days])


def test_row_digest_matches_group_by_equality_semantics(spark):
    strings = [None, "", "a", "A", "a ", "aa"]
    numbers = [None, 0.0, -0.0, nan, -nan, 1.0]
    rows = [
        (s, t, x, y) for s in strings for t in strings for x in numbers for y in numbers
    ]
    df = literal_table(spark, rows, "s string, t string, x double, y double")
    hashed_df = df.select("*", *row_digest(df.columns))
    assert hashed_df.distinct().count() == df.distinct().count()
    assert hashed_df.select(*DIGEST_COLUMNS).distinct().count() == df.distinct().count()
