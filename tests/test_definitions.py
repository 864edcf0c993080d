"""Check that queries expressible in SQL match their reference SQL definitions run in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from fareweather.catalog import QUERIES
from fareweather.definitions import has_sql_definition
from fareweather.estimation.effects import TERMS
from fareweather.jobs.models import build_models
from fareweather.reports import queries as reports
from fareweather.sources.warehouse import Warehouse
from tests.compare import assert_matches_definition
from tests.odd_tables import make_edge_case_tables
from tests.samples import overwrite_raw_tables

DEFINITION_BY_QUERY = {name: name for name in QUERIES if has_sql_definition(name)} | {
    "agg_before_join": "agg_trip_duration_by_weather",
    "stream_daily_aggregate": "agg_trip_duration_by_weather",
}

REPORTS = [
    name
    for name in DEFINITION_BY_QUERY
    if hasattr(reports, name) or name.startswith(("data_", "layer_"))
]

# Queries that switch strategy when a lookup exceeds the broadcast threshold or a key is skewed.
SIZE_DEPENDENT = (
    "daily_figures_point_in_time",
    "duplicate_key_conflicts",
    "marts_incremental_refresh",
    "route_duration_outliers",
    "trip_weather_joined",
    "trips_incremental_load",
    "trips_load_by_release",
    "trips_merge_corrections",
    "trips_rejected_rows",
    "weather_payload_unnest",
    "weather_revision_history",
    "weather_upsert",
    "weather_upsert_counts",
)

# Queries that use date addition, timestamp subtraction or integer sums.
PRONE_TO_OVERFLOW = (
    "agg_trip_duration_by_weather",
    "backfill_resume_plan",
    "bronze_tables_setup",
    "daily_duration_anomalies",
    "meter_clock_agreement",
    "route_duration_outliers",
    "snow_recovery_curve",
    "speed_by_distance_and_weather",
    "taxi_idle_time_by_weather",
    "weather_daily_ingest",
)


@pytest.fixture(scope="module")
def odd_warehouse(spark, tmp_path_factory) -> str:
    """Build a warehouse from the edge-case tables and return its root directory."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    rows_by_table = make_edge_case_tables()
    overwrite_raw_tables(
        warehouse,
        **{
            n: rows_by_table[n]
            for n in ("bronze_trips", "bronze_weather", "weather_codes")
        }
    )
    build_models(warehouse, by_day=True)
    return warehouse.root


@pytest.fixture(scope="module")
def finished() -> dict[str, Future]:
    return {}


@pytest.fixture
def folder(request, tables) -> str:
    return request.getfixturevalue(tables)


@pytest.fixture
def result(request, spark, finished, tables, folder) -> DataFrame:
    """Return the query result for the current test case.

    A single small query leaves most cores idle, so the first case of a parametrized test runs the
    queries for all of its selected cases concurrently.
    """

    def run_query(name: str) -> DataFrame:
        df = QUERIES[name](spark, folder)
        return spark.createDataFrame(df.toArrow(), df.schema)

    if request.node.nodeid not in finished:
        cases = (
            item for item in request.session.items if item.function is request.function
        )
        with ThreadPoolExecutor(5) as pool:
            for case in cases:
                if case.callspec.params["tables"] == tables:
                    finished[case.nodeid] = pool.submit(
                        run_query, case.callspec.params["name"]
                    )
    return finished.pop(request.node.nodeid).result()


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("tables", ["odd_warehouse"])
def test_report_on_materialized_tables_matches_sql_definition(result, odd_dir, name):
    assert_matches_definition(result, odd_dir, name)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
@pytest.mark.parametrize("tables", ["odd_dir"])
def test_large_table_strategy_matches_sql_definition(as_if_huge, result, folder, name):
    assert_matches_definition(result, folder, name)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in DEFINITION_BY_QUERY]
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_without_sql_definition_handles_empty_tables(result, name):
    assert len(result.collect()) == (
        len(TERMS) if name == "robust_duration_regression" else 0
    )
