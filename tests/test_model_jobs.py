"""Tests for full and incremental model builds and the end-to-end refresh."""

from datetime import date

import pytest

from fareweather.jobs import trips
from fareweather.jobs.incremental import update_models
from fareweather.jobs.models import MODELS, ModelBuildError, build_model, build_models
from fareweather.jobs.refresh import refresh
from fareweather.quality.queries import layer_row_reconciliation
from fareweather.sources.raw import RawTables
from fareweather.sources.warehouse import create_scratch_warehouse
from tests.compare import assert_same_rows
from tests.samples import CODES, make_df, overwrite_raw_tables, make_trip, weather
from tests.stops import crash_before_publishing

UNCHANGED_DAY = date(2023, 9, 9)
TRIPS = [
    make_trip("quiet", "2023-09-09 08:00"),
    make_trip(None, "2023-07-01 08:00"),
    make_trip("moved", "2023-07-02 08:00"),
    make_trip("moved", "2023-08-02 08:00"),
    make_trip("spoilt", "2023-07-03 08:00"),
    make_trip("undated", None),
]
WEATHER = [weather(UNCHANGED_DAY), weather("2023-07-02"), weather("2023-07-03")]


@pytest.fixture
def built(warehouse):
    overwrite_raw_tables(
        warehouse, bronze_trips=TRIPS, bronze_weather=WEATHER, weather_codes=CODES
    )
    build_models(warehouse, by_day=True)
    return warehouse


def _assert_matches_full_rebuild(warehouse):
    for name, model in MODELS.items():
        assert_same_rows(
            warehouse.read(name), model.plan(*map(warehouse.read, model.inputs))
        )


def _get_unchanged_day_folders(warehouse):
    tables = map(warehouse.table, ("stg_trips", "trip_weather_joined"))
    return [table.current.covering({UNCHANGED_DAY}).folders for table in tables]


def test_failed_model_preserves_its_table_and_skips_only_downstream_models(
    built, tmp_path
):
    # Simulate a corrupt Parquet file.
    (tmp_path / "trips.parquet").write_text("damaged")
    built.table("bronze_trips").link(str(tmp_path / "trips.parquet"))
    with pytest.raises(ModelBuildError) as exc_info:
        build_models(built)
    assert list(exc_info.value.failed) == ["stg_trips"]
    assert exc_info.value.skipped == [
        "trip_weather_joined",
        "agg_trip_duration_by_weather",
    ]
    assert [built.table(name).version for name in MODELS] == [1, 2, 1, 1]


def test_incremental_update_applies_trip_inserts_updates_and_deletes(spark, built):
    folders_before = _get_unchanged_day_folders(built)
    new_trips = [
        make_trip(None, "2023-07-05"),
        make_trip("spoilt", "2023-07-06", trip_seconds=0),
        make_trip("new"),
    ]
    built.table("bronze_trips").append(make_df(spark, "bronze_trips", new_trips))
    trips.reload_month(
        built.table("bronze_trips"), make_df(spark, "source_trips", []), 2023, 8
    )

    assert "stg_weather" not in update_models(built)
    _assert_matches_full_rebuild(built)
    assert _get_unchanged_day_folders(built) == folders_before
    assert update_models(built) == []


def test_incremental_update_applies_weather_and_code_lookup_changes(built):
    folders_before = _get_unchanged_day_folders(built)
    overwrite_raw_tables(
        built, bronze_weather=[WEATHER[0], *[weather("2023-07-01", weather_code=2)] * 2]
    )
    assert "stg_trips" not in update_models(built)
    _assert_matches_full_rebuild(built)
    assert _get_unchanged_day_folders(built) == folders_before

    overwrite_raw_tables(built, weather_codes=CODES[1:])
    update_models(built)
    _assert_matches_full_rebuild(built)


def test_row_reconciliation_detects_stale_layer(spark, built):
    overwrite_raw_tables(
        built,
        bronze_trips=[
            make_trip("quiet", "2023-09-09"),
            make_trip("late", "2023-09-09"),
        ],
    )
    build_model(built, "stg_trips")
    counts_by_day = {
        row[0]: row[1:] for row in layer_row_reconciliation(spark, built.root).collect()
    }
    assert counts_by_day[UNCHANGED_DAY] == (2, 0, 0, 2, 1, 1)
    assert counts_by_day[date(2023, 8, 2)] == (0, 0, 0, 0, 0, 1)


def test_interrupted_update_recovers_on_next_run(spark, built):
    model_names = ("stg_trips", "trip_weather_joined", "agg_trip_duration_by_weather")
    for day, name in enumerate(model_names):
        new_trips_df = make_df(
            spark, "bronze_trips", [make_trip(None, f"2023-10-1{day}")]
        )
        built.table("bronze_trips").append(new_trips_df)
        with crash_before_publishing(name):
            update_models(built)
    update_models(built)
    _assert_matches_full_rebuild(built)


def test_incremental_update_after_unpartitioned_build_matches_full_rebuild(
    spark, odd_dir
):
    raw_tables = RawTables(spark, odd_dir)
    warehouse = create_scratch_warehouse(
        raw_tables, "bronze_trips", "bronze_weather", "weather_codes"
    )
    build_models(warehouse)
    trips.merge_corrections(
        warehouse.table("bronze_trips"), raw_tables.read("source_trips")
    )
    update_models(warehouse)
    _assert_matches_full_rebuild(warehouse)
