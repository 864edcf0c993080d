"""Test the regressions and bootstrap against in-memory reference implementations on all rows."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from fareweather.estimation import effects, queries
from fareweather.operators.bootstrap import bootstrap_means
from fareweather.plans.layers import open_layers
from fareweather.schemas import ROUTE_COLUMNS
from fareweather.sources.literals import literal_table
from tests.compare import assert_same_rows, get_reference_frame

AREA = "pickup_community_area"


def _load_regression_data(data_dir: str) -> pd.DataFrame:
    pdf = get_reference_frame(data_dir, "trip_weather_joined").dropna(
        subset=effects.TERMS[2:]
    )
    pdf = pdf[np.isfinite(pdf.trip_miles) & (pdf.trip_miles > 0)]
    return pdf.assign(intercept=1.0, log_miles=np.log(pdf.trip_miles))


def _build_design_matrix_and_target(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return pdf[list(effects.TERMS)].to_numpy(float), np.log(
        pdf.trip_seconds.to_numpy(float)
    )


def test_district_models_match_numpy_least_squares(spark, data_dir):
    expected = {}
    for area, area_pdf in _load_regression_data(data_dir).groupby(AREA):
        x, y = _build_design_matrix_and_target(area_pdf)
        coefficients, _, rank, _ = np.linalg.lstsq(x, y)
        if len(area_pdf) >= 50 and rank == len(effects.TERMS):
            rmse = np.sqrt(np.mean((y - x @ coefficients) ** 2))
            for term, coefficient in zip(effects.TERMS, coefficients, strict=True):
                expected[area, term] = pytest.approx(
                    (coefficient, len(area_pdf), rmse), rel=1e-7
                )
    actual = queries.duration_linear_model(spark, data_dir).collect()
    assert expected and {row[:2]: row[2:] for row in actual} == expected


def test_robust_factors_match_iteratively_reweighted_least_squares(spark, data_dir):
    x, y = _build_design_matrix_and_target(_load_regression_data(data_dir))
    coefficients = np.linalg.lstsq(x, y)[0]
    for _ in range(1_000):
        weighted_xt = x.T * (0.25 / np.maximum(np.abs(y - x @ coefficients), 0.25))
        coefficients = np.linalg.solve(weighted_xt @ x, weighted_xt @ y)
    actual = queries.robust_duration_regression(spark, data_dir).collect()
    assert {term: (factor, row_count) for term, factor, row_count in actual} == {
        term: (pytest.approx(factor, rel=1e-8), len(y))
        for term, factor in zip(effects.TERMS, np.exp(coefficients), strict=True)
    }


@pytest.mark.parametrize("snowfall", ["0D", "0.1D", "rain_sum_mm / 3 + 1"])
def test_collinear_terms_produce_no_fit(spark, odd_dir, snowfall):
    joined_df = open_layers(spark, odd_dir).joined(AREA).drop("snowfall_sum_cm")
    joined_df = joined_df.selectExpr("*", f"{snowfall} AS snowfall_sum_cm")
    assert effects.fit_district_models(joined_df).collect() == []
    factors_df = effects.estimate_robust_factors(joined_df).select("term", "factor")
    assert dict(factors_df.collect()) == dict.fromkeys(effects.TERMS)


def test_day_factors_solve_the_normal_equations(spark, data_dir):
    trips_pdf = get_reference_frame(data_dir, "stg_trips").dropna(
        subset=["trip_date", *ROUTE_COLUMNS]
    )
    day_idx, dates = pd.factorize(trips_pdf.trip_date)
    route_idx = len(dates) + trips_pdf.groupby(list(ROUTE_COLUMNS)).ngroup().to_numpy()
    lhs = np.zeros((route_idx.max() + 1,) * 2)
    rhs = np.zeros(route_idx.max() + 1)
    lhs[range(len(dates)), range(len(dates))] = 1
    for row_idx in (day_idx, route_idx):
        np.add.at(rhs, row_idx, np.log(trips_pdf.trip_seconds.to_numpy(float)))
        for col_idx in (day_idx, route_idx):
            np.add.at(lhs, (row_idx, col_idx), 1)
    factors = np.exp(np.linalg.solve(lhs, rhs)[: len(dates)])
    assert_same_rows(
        queries.route_adjusted_day_effects(spark, data_dir),
        zip(dates.date, np.bincount(day_idx).tolist(), factors.tolist(), strict=True),
    )


def test_bootstrap_variance_matches_exhaustive_resampling(spark):
    groups = {
        "even": [(3, 30.0), (4, 52.0), (2, 19.0), (3, 41.0), (5, 44.0)],
        "lopsided": [(1, 900.0), (1_000_000, 9e6), (2, 10.0), (1, 12.0)],
        "constant": [(2, 8.0), (3, 12.0)],
        "single": [(4, 10.0)],
    }
    rows = [
        (name, *cluster) for name, clusters in groups.items() for cluster in clusters
    ]
    df = literal_table(spark, rows, "name string, size bigint, total double")
    for row in bootstrap_means(df, ["name"], "size", "total").collect():
        sums = np.array(list(product(groups[row.name], repeat=row.cluster_count))).sum(
            axis=1
        )
        assert row.variance == pytest.approx(
            np.var(sums[:, 1] / sums[:, 0]), rel=1e-6, abs=1e-12
        )


def test_wet_day_effect_matches_day_level_cluster_bootstrap(spark, data_dir):
    trips_pdf = get_reference_frame(data_dir, "trip_weather_joined").dropna(
        subset="precipitation_sum_mm"
    )
    rng, expected = np.random.default_rng(0), {}
    for area, area_pdf in trips_pdf.groupby(AREA):
        wet_pdf, dry_pdf = (
            area_pdf[area_pdf.precipitation_sum_mm > 0],
            area_pdf[area_pdf.precipitation_sum_mm <= 0],
        )
        day_counts = [group_pdf.trip_date.nunique() for group_pdf in (wet_pdf, dry_pdf)]
        variance = 0
        if min(day_counts) < 5:
            continue
        for group_pdf in (wet_pdf, dry_pdf):
            daily_totals = (
                group_pdf.groupby("trip_date")
                .duration_minutes.agg(["sum", "size"])
                .to_numpy()
            )
            sums = rng.choice(daily_totals, (5_000, len(daily_totals))).sum(axis=1)
            variance += np.var(sums[:, 0] / sums[:, 1])
        effect = wet_pdf.duration_minutes.mean() - dry_pdf.duration_minutes.mean()
        expected[area] = (
            *day_counts,
            pytest.approx(effect),
            pytest.approx(variance**0.5, rel=0.1),
        )
    actual = queries.bootstrap_wet_effect(spark, data_dir).collect()
    assert expected and {row[0]: row[1:] for row in actual} == expected
