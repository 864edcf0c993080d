"""Tests that streaming jobs match their SQL definitions regardless of batching or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial

import pytest

from fareweather.jobs.incremental import update_models
from fareweather.jobs.models import build_model
from fareweather.operators.joins import BROADCAST_BYTES_SETTING
from fareweather.sources.raw import RawTables
from fareweather.sources.warehouse import Warehouse, create_scratch_warehouse
from fareweather.streaming import marts, monitoring, trips, weather
from tests.compare import assert_matches_definition, assert_same_rows
from tests.samples import (
    CODES,
    WIDE_TRIP_BYTES,
    make_response,
    append_input_file,
    overwrite_raw_tables,
    make_trip,
    make_wide_trip,
    write_tables,
)
from tests.stops import crash_after_publishing, crash_before_publishing
from tests.work import measured_work


@pytest.fixture
def raw(spark, odd_dir) -> RawTables:
    return RawTables(spark, odd_dir)


@pytest.fixture
def file_by_file(raw):
    return partial(raw.stream, files_per_batch=1)


def test_weather_ingest(raw, file_by_file):
    warehouse = create_scratch_warehouse(raw, "weather_codes")
    run = partial(weather.ingest_weather, warehouse, file_by_file("weather_payloads"))
    with crash_after_publishing("live_weather"):
        run()
    run()
    assert_matches_definition(
        warehouse.read("live_weather"), raw.folder, "stream_weather_ingest"
    )
    quarantined_df = warehouse.read("rejected_answers").select("payload_id")
    assert quarantined_df.count() == quarantined_df.distinct().count() > 0


def test_trip_load(raw, file_by_file):
    warehouse = create_scratch_warehouse(raw, "bronze_trips")
    run = partial(trips.load_trips, warehouse, file_by_file("source_trips"))
    for simulate_crash in (crash_before_publishing, crash_after_publishing):
        with simulate_crash("bronze_trips"):
            run()
    assert list(run()) == [1, 2]
    assert run() == {}
    assert_matches_definition(
        warehouse.read("bronze_trips"), raw.folder, "trips_incremental_load"
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_trip_staging(request, raw, file_by_file, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    warehouse = create_scratch_warehouse(raw)
    run = partial(trips.stage_feed, warehouse, file_by_file("source_trips"))
    for _ in range(2):
        with crash_after_publishing("stg_trips"):
            run()
    run()
    assert_matches_definition(
        warehouse.read("stg_trips"), raw.folder, "stream_stg_trips"
    )


def test_daily_mart(raw, file_by_file):
    warehouse = create_scratch_warehouse(raw, "bronze_weather", "weather_codes")
    run = partial(marts.maintain_daily_mart, warehouse, file_by_file("bronze_trips"))
    mart = "agg_trip_duration_by_weather"
    with crash_before_publishing(mart):
        run()
    run()
    assert_matches_definition(warehouse.read(mart), raw.folder, mart)


def test_late_weather_join(raw, file_by_file):
    warehouse = create_scratch_warehouse(raw, "weather_codes")
    streams = map(file_by_file, ("bronze_trips", "weather_payloads"))
    run = partial(marts.join_late_weather, warehouse, *streams)
    with crash_before_publishing("live_trip_weather"):
        run()
    run()
    assert_matches_definition(
        warehouse.read("live_trip_weather"), raw.folder, "stream_late_weather_join"
    )


def test_release_quality(raw, file_by_file):
    warehouse = create_scratch_warehouse(raw)
    run = partial(monitoring.watch_releases, warehouse, file_by_file("source_trips"))
    with crash_after_publishing("release_quality"):
        run()
    run()
    assert_matches_definition(
        warehouse.read("release_quality"), raw.folder, "stream_release_quality"
    )


def test_trip_is_excluded_while_latest_record_is_invalid(spark, warehouse, tmp_path):
    arrivals = [
        (make_trip("k", "2023-07-01"), [date(2023, 7, 1)]),
        (make_trip("k", "2023-07-03", trip_seconds=None), []),
        (make_trip("k", "2023-07-02"), []),
        (make_trip("k", "2023-07-04"), [date(2023, 7, 4)]),
    ]
    for record, expected_dates in arrivals:
        append_input_file(tmp_path, "source_trips", [record])
        trips.stage_feed(warehouse, RawTables(spark, tmp_path).stream("source_trips"))
        assert_same_rows(
            warehouse.read("stg_trips").select("trip_date"), zip(expected_dates)
        )


def test_trip_is_written_immediately_and_updated_with_late_weather(
    spark, warehouse, tmp_path
):
    raw = RawTables(spark, write_tables(tmp_path))
    overwrite_raw_tables(warehouse, weather_codes=CODES)
    arrivals = [
        ("bronze_trips", make_trip("k"), (None, None)),
        (
            "weather_payloads",
            make_response(1, "2023-07-01", fetched_at="2023-07-03"),
            (1, "Fair"),
        ),
        (
            "weather_payloads",
            make_response(2, "2023-07-01", fetched_at="2023-07-02"),
            (1, "Fair"),
        ),
        (
            "weather_payloads",
            make_response(0, "2023-07-01", fetched_at="2023-07-04"),
            (0, "Fair"),
        ),
    ]
    for table_name, row, expected in arrivals:
        append_input_file(tmp_path, table_name, [row])
        marts.join_late_weather(
            warehouse, *map(raw.stream, ("bronze_trips", "weather_payloads"))
        )
        joined_df = warehouse.read("live_trip_weather")
        assert_same_rows(joined_df.select("payload_id", "weather_category"), [expected])


def test_batch_update_is_correct_after_streaming_write(raw):
    warehouse = create_scratch_warehouse(
        raw, "bronze_trips", "bronze_weather", "weather_codes"
    )
    update_models(warehouse)
    marts.maintain_daily_mart(warehouse, raw.stream("source_trips"))
    update_models(warehouse)
    mart = "agg_trip_duration_by_weather"
    assert_matches_definition(warehouse.read(mart), raw.folder, mart)


def test_stream_bootstraps_from_batch_build(spark, warehouse, tmp_path):
    overwrite_raw_tables(
        warehouse,
        bronze_trips=[
            make_trip("kept"),
            make_trip("spoilt", "2023-07-03", trip_seconds=0),
        ],
    )
    build_model(warehouse, "stg_trips")
    append_input_file(
        tmp_path,
        "source_trips",
        [make_trip("spoilt", "2023-07-02"), make_trip("kept"), make_trip("new")],
    )
    trips.stage_feed(warehouse, RawTables(spark, tmp_path).stream("source_trips"))
    assert_same_rows(
        warehouse.read("stg_trips").select("unique_key"), zip(["kept", "new"])
    )


def test_later_micro_batches_use_state_from_batch_rebuild(spark, warehouse, tmp_path):
    def append_and_stage(*records: dict) -> None:
        append_input_file(tmp_path, "source_trips", records)
        trips.stage_feed(warehouse, RawTables(spark, tmp_path).stream("source_trips"))

    append_and_stage(make_trip("forgotten", "2023-07-20"))
    with crash_before_publishing("stg_trips"):
        append_and_stage(make_trip("pending"))
    bronze_rows = [
        make_trip("undated", None),
        make_trip(None),
        make_trip("spoilt", "2023-07-03", trip_seconds=0),
    ]
    overwrite_raw_tables(warehouse, bronze_trips=[*bronze_rows, make_trip("pending")])
    build_model(warehouse, "stg_trips")
    append_and_stage(
        make_trip("undated", "2023-07-02"), make_trip("forgotten", "2023-07-05")
    )
    append_and_stage(
        make_trip("spoilt", "2023-07-02"),
        make_trip(None, "2023-07-04"),
        make_trip("forgotten", "2023-07-06"),
    )
    assert_same_rows(
        warehouse.read("stg_trips").selectExpr("unique_key", "day(trip_date)"),
        [("pending", 1), ("undated", 2), (None, 4), ("forgotten", 6)],
    )


@pytest.mark.parametrize("job", [trips.load_trips, trips.stage_feed])
def test_micro_batch_cost_is_independent_of_history_size(
    spark, as_if_huge, tmp_path, job
):
    def measure_micro_batch(history_days: int) -> dict:
        folder = tmp_path / str(history_days)
        warehouse = Warehouse(spark, folder / "warehouse")
        history = [
            make_trip(
                f"{day}-{n}" if n else None,
                datetime(2023, 6, 1 + day),
                trip_seconds=n % 10,
            )
            for day in range(history_days)
            for n in range(100)
        ]
        overwrite_raw_tables(warehouse, bronze_trips=history)
        append_input_file(folder, "source_trips", history)
        feed = RawTables(spark, folder).stream("source_trips")
        job(warehouse, feed)
        append_input_file(
            folder,
            "source_trips",
            [make_trip(key, "2023-12-01") for key in ("0-1", "0-10", "", None)],
        )
        with measured_work(spark) as metrics:
            job(warehouse, feed)
        return metrics

    baseline = measure_micro_batch(2)
    scaled = measure_micro_batch(20)
    assert all(
        0 < scaled[metric] <= 1.2 * baseline[metric] + 10
        for metric in ("read", "shuffled")
    )


def test_micro_batch_writes_one_file_per_date_partition(spark, warehouse, tmp_path):
    rows = [
        make_trip(f"{day}-{n}", datetime(2023, 7, day), trip_seconds=n % 3)
        for day in (1, 2, 3)
        for n in range(60)
    ]
    raw = RawTables(spark, write_tables(tmp_path, bronze_trips=rows))
    overwrite_raw_tables(warehouse, weather_codes=CODES)
    marts.join_late_weather(
        warehouse, *map(raw.stream, ("bronze_trips", "weather_payloads"))
    )
    for table_name, row_count in {
        "stg_trips": 120,
        "invalid_trips": 60,
        "live_trip_weather": 120,
    }.items():
        stored_df = warehouse.read(table_name)
        assert (stored_df.count(), len(stored_df.inputFiles())) == (row_count, 3)


def test_first_micro_batch_shuffles_full_rows_once(spark, warehouse, tmp_path):
    rows = [make_wide_trip(f"k{n}") for n in range(600)] + [
        make_wide_trip("k0", "2023-07-02")
    ]
    raw = RawTables(spark, write_tables(tmp_path, source_trips=rows))
    with measured_work(spark) as metrics:
        trips.stage_feed(warehouse, raw.stream("source_trips"))
    assert_matches_definition(
        warehouse.read("stg_trips"), raw.folder, "stream_stg_trips"
    )
    assert len(warehouse.read("stg_trips").inputFiles()) == 2
    assert metrics["shuffled_bytes"] < 1.3 * len(rows) * WIDE_TRIP_BYTES


def test_load_does_not_shuffle_already_loaded_trips(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES_SETTING, 1024)
    rows = [make_wide_trip(f"{n:040}" if n else None) for n in range(630)]
    raw = RawTables(
        spark, write_tables(tmp_path, bronze_trips=rows[:600], source_trips=rows)
    )
    warehouse = create_scratch_warehouse(raw, "bronze_trips")
    with measured_work(spark) as metrics:
        assert trips.load_trips(warehouse, raw.stream("source_trips")) == {0: 31}
    assert_matches_definition(
        warehouse.read("bronze_trips"), raw.folder, "trips_incremental_load"
    )
    assert metrics["shuffled_bytes"] < 0.3 * len(rows) * WIDE_TRIP_BYTES


def test_stream_with_trigger_interval_runs_until_stopped(spark, warehouse, tmp_path):
    def await_version(version: int) -> None:
        deadline = time.monotonic() + 120
        while (
            Warehouse(spark, warehouse.root).table("release_quality").version < version
        ):
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    append_input_file(tmp_path, "source_trips", [make_trip("a")])
    feed = RawTables(spark, tmp_path).stream("source_trips")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitoring.watch_releases, warehouse, feed, every="1 second"
        )
        try:
            await_version(1)
            append_input_file(tmp_path, "source_trips", [make_trip(None)])
            await_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()
    counts_df = warehouse.read("release_quality").select("row_count", "null_key_rows")
    assert_same_rows(counts_df, [(2, 1)])
