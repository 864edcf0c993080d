"""Test sketches, sampling and sigma-clipped means against exact results computed in Python."""

import math
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import desc, expr

from fareweather.operators.clipping import sigma_clip
from fareweather.operators.sampling import stratified_sample
from fareweather.operators.skew import HOT_KEY_ROWS_SETTING
from fareweather.reports import queries, sketches
from fareweather.schemas import COORDINATES
from fareweather.sources.literals import literal_table
from tests.compare import assert_same_rows, get_reference_rows


def _group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _seconds_by_day(data_dir: str) -> dict:
    return _group_by_key(
        get_reference_rows(data_dir, "stg_trips", "trip_date", "trip_seconds")
    )


def _reference_sigma_clip(values: list[int]) -> tuple[int, int, int, float]:
    retained, passes = values, 0
    while True:
        mean = Fraction(sum(retained), len(retained))
        squared_threshold = (
            9 * sum((value - mean) ** 2 for value in retained) / len(retained)
        )
        inliers = [
            value for value in retained if (value - mean) ** 2 <= squared_threshold
        ]
        if len(inliers) == len(retained):
            return len(values), len(retained), passes, float(mean)
        retained, passes = inliers, passes + 1


def test_clipped_means_match_reference_implementation(spark, data_dir):
    expected = {
        day: _reference_sigma_clip(values)
        for day, values in _seconds_by_day(data_dir).items()
    }
    assert_same_rows(
        queries.clipped_daily_duration(spark, data_dir),
        [(day, *counts, mean / 60) for day, (*counts, mean) in expected.items()],
    )


@pytest.mark.parametrize("values_per_task", [1_000, 3])
def test_sigma_clip_keeps_boundary_values_and_iterates_to_convergence(
    spark, configure, values_per_task
):
    configure(HOT_KEY_ROWS_SETTING, values_per_task)
    at_threshold = [7] * 9 + [17]
    above_threshold = [7] * 10 + [17]
    one_outlier_per_pass = [1] * 30 + [8**power for power in range(1, 21)]
    groups = [
        at_threshold,
        above_threshold,
        one_outlier_per_pass,
        [1] + [1_000] * 20,
        [2**63 - 1] * 3 + [1],
    ]
    groups += [
        [value - 2**62 for value in values]
        for values in (at_threshold, above_threshold)
    ]
    values_by_day = {
        None: [5],
        **{date(2023, 7, n): values for n, values in enumerate(groups, start=1)},
    }
    rows = [(day, value) for day, values in values_by_day.items() for value in values]
    clipped_df = sigma_clip(
        literal_table(spark, rows, "dated date, x bigint"), "dated", "x", 3
    )
    assert_same_rows(
        clipped_df,
        [
            (day, *_reference_sigma_clip(values))
            for day, values in values_by_day.items()
        ],
    )


def _assert_quantile_ranks(actual, seconds_by_day):
    assert {row.trip_date for row in actual} == set(seconds_by_day)
    for day, count, *estimates in actual:
        values = seconds_by_day[day]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * count - 1
            )


def test_daily_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    actual = queries.approx_daily_duration_quantiles(spark, data_dir).collect()
    _assert_quantile_ranks(actual, _seconds_by_day(data_dir))


def test_active_taxi_estimates_are_within_five_percent(spark, data_dir):
    rows = get_reference_rows(
        data_dir, "trip_weather_joined", "trip_date", "weather_category", "taxi_id"
    )
    taxis_by_group = _group_by_key(
        (group_key, taxi_id)
        for day, category, taxi_id in rows
        for group_key in (
            ("day", day and f"{day}"),
            ("month", day and f"{day:%Y-%m}"),
            ("category", category),
        )
    )
    actual = queries.approx_active_taxis(spark, data_dir).collect()
    assert len(actual) == len(taxis_by_group)
    for grain, value, trip_count, estimate in actual:
        exact_count = len(set(taxis_by_group[grain, value]) - {None})
        assert trip_count == len(taxis_by_group[grain, value])
        assert abs(estimate - exact_count) <= (
            max(0.05 * exact_count, 2) if exact_count else 0
        )


def _assert_busy_routes(actual, rows):
    route_counts = Counter(
        row for row in rows if all(x is not None and x == x for x in row[1:])
    )
    category_totals = Counter(route[0] for route in route_counts.elements())
    actual_by_route = {tuple(row[:5]): row for row in actual}
    assert len(actual_by_route) == len(actual)
    assert set(actual_by_route) >= {
        route
        for route, n in route_counts.items()
        if n >= category_totals[route[0]] / 100
    }
    for route, row in actual_by_route.items():
        assert row.category_trips == category_totals[route[0]]
        assert (
            abs(row.trip_estimate - route_counts[route])
            <= row.category_trips / 200
            <= route_counts[route]
        )


def test_busy_routes_includes_heavy_hitters_and_excludes_rare_routes(spark, data_dir):
    rows = get_reference_rows(
        data_dir, "trip_weather_joined", "weather_category", *COORDINATES
    )
    _assert_busy_routes(queries.approx_busy_routes(spark, data_dir).collect(), rows)


def test_sketches_meet_error_bounds_when_input_exceeds_capacity(spark):
    row_count = 100_000
    route_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END"
    trips_df = spark.range(row_count, numPartitions=7).selectExpr(
        "date(NULL) AS trip_date",
        "'Fair' AS weather_category",
        "string(id) AS taxi_id",
        f"id * 7919 % {row_count} AS trip_seconds",
        *(f"double({route_expr}) AS {name}" for name in COORDINATES),
    )
    _assert_quantile_ranks(
        sketches.daily_duration_quantiles(trips_df).collect(), {None: range(row_count)}
    )
    routes = map(tuple, trips_df.select("weather_category", *COORDINATES).collect())
    _assert_busy_routes(sketches.busy_routes(trips_df).collect(), routes)
    empty_weather_df = literal_table(
        spark, [], "weather_date date, weather_category string"
    )
    for row in sketches.active_taxis(trips_df, empty_weather_df).collect():
        assert row.taxi_estimate == pytest.approx(row_count, rel=0.05)


def test_stratified_sample_takes_one_percent_per_day_and_is_representative(
    spark, data_dir
):
    sample_df = queries.dashboard_stratified_sample(spark, data_dir)
    sampled_rows = sample_df.collect()
    trips = get_reference_rows(data_dir, "stg_trips", *sample_df.columns[:-1])
    sampled_keys = {row.unique_key for row in sampled_rows}
    assert_same_rows(
        (row[:-1] for row in sampled_rows),
        (row for row in trips if row[0] in sampled_keys),
    )

    weights = _group_by_key((row.trip_date, row.sample_weight) for row in sampled_rows)
    for day, count in Counter(row[1] for row in trips).items():
        assert len(weights[day]) == math.ceil(count / 100)
        assert sum(weights[day]) == pytest.approx(count)
    for threshold in (row.trip_seconds for row in sampled_rows):
        weighted_count = sum(
            row.sample_weight for row in sampled_rows if row.trip_seconds <= threshold
        )
        exact_count = sum(row[2] <= threshold for row in trips)
        assert abs(weighted_count - exact_count) / len(trips) <= 3 / math.sqrt(
            len(sampled_rows)
        )


def test_large_stratum_is_sampled_uniformly_regardless_of_row_order(spark, as_if_huge):
    df = spark.range(30_001).withColumn("stratum", expr("if(id < 30000, NULL, 1)"))
    shuffled_df = df.repartition(5).sortWithinPartitions(desc("id"))
    sampled_rows = stratified_sample(df, "stratum", "id", one_in=100).collect()
    assert_same_rows(
        stratified_sample(shuffled_df, "stratum", "id", one_in=100), sampled_rows
    )
    assert Counter(row.stratum for row in sampled_rows) == {None: 300, 1: 1}
    assert 120 < sum(row.id < 15_000 for row in sampled_rows) < 180
