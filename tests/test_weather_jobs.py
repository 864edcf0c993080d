"""Tests for the daily weather ingest, backfill and batch merge jobs."""

from datetime import date
from pathlib import Path

import pytest

from fareweather.functions.days import DayRange
from fareweather.jobs import weather as jobs
from tests.compare import assert_same_rows
from tests.samples import CODES, make_response, make_df, overwrite_raw_tables, weather
from tests.stops import crash_before_publishing


@pytest.fixture(autouse=True)
def stored_weather(warehouse):
    overwrite_raw_tables(
        warehouse, weather_codes=CODES, bronze_weather=[weather("2023-07-01")] * 2
    )


def _read_daily_precipitation(warehouse, table_name="bronze_weather"):
    return warehouse.read(table_name).selectExpr(
        "day(weather_date)", "precipitation_sum_mm"
    )


def test_daily_ingest_loads_previous_day_and_is_idempotent(spark, warehouse):
    responses = [
        make_response(1, "2023-07-01", rain=1.0),
        make_response(2, "2023-07-02", rain=2.0, fetched_at="2024-01-02"),
        make_response(3, "2023-07-02", rain=3.0),
        make_response(4, "2023-07-02", fetched_at="2024-01-03", body="<html>"),
        make_response(5, "2023-07-02", fetched_at="2024-01-03", job="backfill"),
    ]
    payloads_df = make_df(spark, "weather_payloads", responses)
    with crash_before_publishing("bronze_weather"):
        jobs.ingest_daily(warehouse, payloads_df, date(2023, 7, 3))
    for _ in range(2):
        report = jobs.ingest_daily(warehouse, payloads_df, date(2023, 7, 3))

    assert (report.status, report.rows, report.rejected) == ("ok", 1, {"bad_json": 1})
    assert_same_rows(
        _read_daily_precipitation(warehouse), [(1, 0.0), (1, 0.0), (2, 2.0)]
    )
    quarantined_df = warehouse.read("rejected_answers").select(
        "payload_id", "body", "status"
    )
    assert_same_rows(quarantined_df, [(4, "<html>", "bad_json")])


@pytest.mark.parametrize(("text", "status"), [("{}", "no_data"), ("{", "failed")])
def test_empty_or_malformed_response_writes_no_weather(spark, warehouse, text, status):
    payloads_df = make_df(
        spark, "weather_payloads", [make_response(1, "2023-07-01", body=text)]
    )
    assert jobs.ingest_daily(warehouse, payloads_df, date(2023, 7, 2)).status == status
    assert warehouse.table("bronze_weather").version == 1


@pytest.mark.parametrize(("chunk_days", "rows_per_chunk"), [(2, [2, 0, 1]), (60, [3])])
def test_backfill_respects_date_range_regardless_of_chunk_size(
    spark, warehouse, chunk_days, rows_per_chunk
):
    responses = [
        make_response(
            1, "2023-06-30", "2023-07-01", "2023-07-02", rain=None, job="backfill"
        ),
        make_response(
            2, "2023-07-02", "2023-07-05", "2023-07-06", rain=2.0, job="backfill"
        ),
        make_response(3, "2023-07-03"),
    ]
    date_range = DayRange(date(2023, 7, 1), date(2023, 7, 5))
    report = jobs.backfill(
        warehouse, make_df(spark, "weather_payloads", responses), date_range, chunk_days
    )
    assert (report.rows, [row_count for _, row_count in report.chunks]) == (
        3,
        rows_per_chunk,
    )
    assert [day for chunk, _ in report.chunks for day in chunk] == list(date_range)
    assert_same_rows(
        _read_daily_precipitation(warehouse), [(1, None), (1, None), (2, 2.0), (5, 2.0)]
    )


def test_jobs_process_only_requested_dates(spark, warehouse):
    responses = [
        make_response(1, "2023-07-01", "2023-07-02"),
        make_response(2, "2023-07-01", "2023-07-31", job="backfill", body="{"),
    ]
    payloads_df = make_df(spark, "weather_payloads", responses)
    assert (
        jobs.backfill(warehouse, payloads_df, DayRange.of_month(2021, 1)).status
        == "no_data"
    )
    assert (
        jobs.backfill(warehouse, payloads_df, DayRange.of_month(2023, 7)).status
        == "failed"
    )
    assert jobs.ingest_daily(warehouse, payloads_df, date(2023, 7, 3)).rows == 1
    assert_same_rows(
        _read_daily_precipitation(warehouse), [(1, 0.0), (1, 0.0), (2, 1.0)]
    )


def test_backfill_writes_to_custom_target_table(spark, warehouse):
    payloads_df = make_df(
        spark, "weather_payloads", [make_response(1, "2023-07-09", job="backfill")]
    )
    jobs.backfill(
        warehouse, payloads_df, target=warehouse.table("trial", like="bronze_weather")
    )
    assert_same_rows(_read_daily_precipitation(warehouse, "trial"), [(9, 1.0)])
    assert warehouse.table("bronze_weather").version == 1


def test_each_batch_is_merged_atomically(spark, warehouse):
    days_by_batch = {1: [1, 2], 2: [2], 3: [2, 3, None], 4: [1, 4, 4]}
    rows = [
        weather(
            day and date(2023, 7, day),
            batch_id=batch_id,
            precipitation_sum_mm=float(batch_id),
        )
        for batch_id, days in days_by_batch.items()
        for day in days
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.iterdir())
    report = jobs.merge_batches(warehouse, make_df(spark, "weather_batches", rows))

    assert (report.rows, report.rejected) == (2, {"null_date": 1, "repeated_date": 1})
    assert_same_rows(
        _read_daily_precipitation(warehouse), [(1, 1.0), (1, 1.0), (2, 2.0)]
    )
    expected_rejections = [(3, "null_date", 3), (4, "repeated_date", 3)]
    assert_same_rows(warehouse.read("rejected_batches"), expected_rejections)
    assert set(checkpoint_dir.iterdir()) == scratch_before


def test_merge_writes_nothing_on_empty_input_or_schema_mismatch(spark, warehouse):
    batches_df = make_df(spark, "weather_batches", [])
    assert jobs.merge_batches(warehouse, batches_df).status == "no_data"
    with pytest.raises(ValueError, match="rain_sum_mm"):
        jobs.merge_batches(
            warehouse, batches_df.withColumn("rain_sum_mm", batches_df.data_source)
        )
    assert warehouse.table("bronze_weather").version == 1
