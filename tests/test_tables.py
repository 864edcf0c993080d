"""Tests for atomic table writes and for allocating and cleaning up shared scratch space."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from fareweather.jobs.housekeeping import find_superseded_folders
from fareweather.plans.staging import stage_trips
from fareweather.sources.raw import RawTables
from fareweather.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from fareweather.sources.tables import (
    ConcurrentWriteError,
    WriteDistribution,
    NotNullViolationError,
)
from fareweather.sources.warehouse import MissingTableError, Warehouse
from tests.compare import assert_same_rows
from tests.samples import make_df, overwrite_raw_tables, make_trip, weather

FIRST, SECOND = date(2023, 7, 1), date(2023, 7, 2)
TRIPS = [
    make_trip("a", "2023-07-01 23:45"),
    make_trip("b", "2023-07-02 00:00"),
    make_trip("c", None),
]


def _keys(df) -> list[str]:
    return sorted(row.unique_key for row in df.collect())


def _to_local_path(path: str) -> Path:
    return Path(urlparse(path).path)


def _read_file_contents(path: str) -> dict[Path, bytes]:
    return {
        file: file.read_bytes()
        for file in _to_local_path(path).rglob("*")
        if file.is_file()
    }


def test_trips_are_partitioned_and_pruned_by_start_date(warehouse):
    overwrite_raw_tables(warehouse, bronze_trips=TRIPS)
    table = warehouse.table("bronze_trips")
    assert table.current.days() == {FIRST, SECOND, None}
    assert _keys(table.read({FIRST, None})) == ["a", "c"]
    assert all(
        "trip_date=2023-07-02" in file for file in table.read({SECOND}).inputFiles()
    )


@pytest.mark.parametrize("filing", [WriteDistribution.BY_DAY, WriteDistribution.FLAT])
def test_append_and_partition_overwrite_preserve_other_rows(spark, warehouse, filing):
    def make_staged_df(*rows):
        return stage_trips(make_df(spark, "bronze_trips", rows))

    table = warehouse.table("stg_trips")
    assert table.replace(make_staged_df(*TRIPS), filing=filing) == 3
    assert table.append(make_staged_df(make_trip("d", "2023-07-02 09:00"))) == 1
    expected = [("a", FIRST), ("b", SECOND), ("c", None), ("d", SECOND)]
    assert_same_rows(table.read().select("unique_key", "trip_date"), expected)

    table.replace_days(
        make_staged_df(make_trip("e", "2023-07-01 09:00")), {FIRST, None}
    )
    assert _keys(Warehouse(spark, warehouse.root).read("stg_trips")) == ["b", "d", "e"]


def test_reads_have_snapshot_isolation(warehouse):
    overwrite_raw_tables(warehouse, bronze_trips=TRIPS)
    snapshot_df = warehouse.read("bronze_trips")
    overwrite_raw_tables(warehouse, bronze_trips=[])
    assert _keys(snapshot_df) == ["a", "b", "c"]
    assert _keys(warehouse.read("bronze_trips")) == []


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    overwrite_raw_tables(warehouse, bronze_trips=TRIPS)
    files_before = _read_file_contents(warehouse.root)
    trips_df = make_df(spark, "bronze_trips", [make_trip(f"k{n}") for n in range(20)])
    failing_df = materialize(trips_df).filter(
        assert_true(col("unique_key") != "k19").isNull()
    )
    with pytest.raises(PySparkException):
        warehouse.table("bronze_trips").replace(
            failing_df, filing=WriteDistribution.FLAT
        )
    assert _keys(warehouse.read("bronze_trips")) == ["a", "b", "c"]
    assert _read_file_contents(warehouse.root).items() >= files_before.items()


def test_null_weather_date_is_rejected(warehouse):
    overwrite_raw_tables(warehouse, bronze_weather=[weather(FIRST)])
    files_before = _read_file_contents(warehouse.root)
    with pytest.raises(NotNullViolationError, match="weather_date is null in 1 row"):
        overwrite_raw_tables(warehouse, bronze_weather=[weather(SECOND), weather(None)])
    assert _read_file_contents(warehouse.root) == files_before


def test_second_concurrent_write_is_rejected(spark, warehouse):
    overwrite_raw_tables(warehouse, bronze_trips=TRIPS)
    concurrent_writer = Warehouse(spark, warehouse.root).table("bronze_trips")
    warehouse.table("bronze_trips").append(
        make_df(spark, "bronze_trips", [make_trip("first")])
    )
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.append(make_df(spark, "bronze_trips", [make_trip("second")]))
    assert _keys(warehouse.read("bronze_trips")) == ["a", "b", "c", "first"]


def test_linked_data_is_not_modified_or_listed_for_cleanup(spark, warehouse, odd_dir):
    path = RawTables(spark, odd_dir).path("bronze_trips")
    files_before = _read_file_contents(path)
    warehouse.table("bronze_trips").link(path)
    overwrite_raw_tables(warehouse, bronze_trips=TRIPS)
    assert _read_file_contents(path) == files_before
    assert find_superseded_folders(warehouse) == []


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read("bronze_weather")


def test_folder_is_superseded_only_after_downstream_tables_catch_up(spark, warehouse):
    overwrite_raw_tables(warehouse, bronze_trips=TRIPS)
    warehouse.table("stg_trips").mark({"bronze_trips": 1})
    warehouse.table("bronze_trips").replace_days(
        make_df(spark, "bronze_trips", []), {FIRST}
    )
    assert find_superseded_folders(warehouse) == []

    warehouse.table("stg_trips").mark({"bronze_trips": 2})
    (folder,) = find_superseded_folders(warehouse)
    assert folder.endswith("trip_date=2023-07-01")


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    scratch_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        scoped_df = materialize(spark.range(5))
        assert scoped_df.count() == 5
        assert all(
            _to_local_path(file).is_relative_to(checkpoint_dir)
            for file in scoped_df.inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == scratch_before
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)
