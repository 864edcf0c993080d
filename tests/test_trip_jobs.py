"""Tests for loading, merging and reloading raw trips."""

from datetime import date

import pytest

from fareweather.jobs import trips as jobs
from tests.compare import assert_same_rows
from tests.samples import make_df, overwrite_raw_tables, make_trip
from tests.stops import crash_before_publishing

STORED_FARES = [
    ("known", 1.0),
    ("known", 1.0),
    ("withdrawn", 1.0),
    ("undated", 1.0),
    (None, 1.0),
]


@pytest.fixture
def table(warehouse):
    start_dates = ["2023-07-01", "2023-05-01", "2023-08-20", None, "2023-07-09"]
    rows = [
        make_trip(key, start, fare=fare)
        for (key, fare), start in zip(STORED_FARES, start_dates, strict=True)
    ]
    overwrite_raw_tables(warehouse, bronze_trips=rows)
    return warehouse.table("bronze_trips")


@pytest.fixture
def feed(spark):
    in_window = [
        make_trip(key, "2023-08-01", fare=2.0)
        for key in ("known", "Known", "new", "new", None)
    ]
    out_of_window = [
        make_trip("early", "2023-05-31 23:59"),
        make_trip("late", "2024-01-01"),
        make_trip("never", None),
    ]
    return make_df(spark, "source_trips", in_window + out_of_window)


def _read_fares(table):
    return table.read().select("unique_key", "fare")


def test_load_appends_new_keys_once_and_null_keys_on_every_run(table, feed):
    with crash_before_publishing("bronze_trips"):
        jobs.load_trips(table, feed)
    assert_same_rows(_read_fares(table), STORED_FARES)

    assert [jobs.load_trips(table, feed) for _ in range(2)] == [4, 1]
    appended = [(key, 2.0) for key in ("Known", "new", "new", None, None)]
    assert_same_rows(_read_fares(table), STORED_FARES + appended)


def test_initial_load_ingests_full_date_window(warehouse, feed):
    table = warehouse.table("trial", like="bronze_trips")
    assert jobs.load_trips(table, feed) == 5
    assert table.current.days() == {date(2023, 8, 1)}


def test_merge_replaces_key_across_partitions_and_preserves_other_partitions(
    table, feed
):
    unaffected_partitions = table.current.covering(
        {date(2023, 8, 20), date(2023, 7, 9), None}
    )
    expected = STORED_FARES[2:] + [
        (key, 2.0) for key in ("known", "Known", "new", "new")
    ]
    for inserted, replaced in ((2, 1), (0, 0)):
        assert jobs.merge_corrections(table, feed) == jobs.MergeReport(
            inserted, replaced
        )
        assert_same_rows(_read_fares(table), expected)
        assert table.version == 2
    assert unaffected_partitions.folders <= table.current.folders


@pytest.mark.parametrize("corrected", [[{"fare": 9.0}] * 2, [{}], [{}] * 4])
def test_merge_rewrites_only_partition_with_corrected_key(spark, warehouse, corrected):
    unchanged_rows = [make_trip(f"{day}", f"2023-07-0{day}") for day in range(1, 6)]
    overwrite_raw_tables(
        warehouse, bronze_trips=[*unchanged_rows, make_trip("k"), make_trip("k")]
    )
    table = warehouse.table("bronze_trips")
    before = table.current
    source_rows = [
        *unchanged_rows,
        *(make_trip("k", **overrides) for overrides in corrected),
    ]
    report = jobs.merge_corrections(table, make_df(spark, "source_trips", source_rows))
    assert report == jobs.MergeReport(inserted_keys=0, replaced_keys=1)
    assert (
        (table.current - before).days()
        == (before - table.current).days()
        == {date(2023, 7, 1)}
    )
    assert_same_rows(table.read(), make_df(spark, "bronze_trips", source_rows))


def test_reload_overwrites_only_target_month(table, feed):
    unaffected_partitions = table.current - table.current.covering({date(2023, 8, 20)})
    assert [jobs.reload_month(table, feed, 2023, 8) for _ in range(2)] == [5, 5]
    reloaded = [(key, 2.0) for key in ("known", "Known", "new", "new", None)]
    assert_same_rows(_read_fares(table), STORED_FARES[:2] + STORED_FARES[3:] + reloaded)
    assert unaffected_partitions.folders <= table.current.folders
