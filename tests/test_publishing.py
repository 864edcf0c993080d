"""Test view publishing and compaction: querying by name returns a complete, current snapshot."""

import uuid
from datetime import date

import pytest

from fareweather.jobs import housekeeping, queries, trips
from fareweather.jobs.incremental import update_models
from fareweather.jobs.setup import publish_views, register_views
from fareweather.sources.views import VIEWS
from fareweather.sources.warehouse import Warehouse
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
    get_reference_rows,
    get_physical_plan,
)
from tests.samples import (
    CODES,
    WIDE_TRIP_BYTES,
    make_df,
    overwrite_raw_tables,
    make_trip,
    weather,
    make_wide_trip,
    write_tables,
)
from tests.stops import crash_after_publishing, crash_before_publishing
from tests.work import measured_work

MART = "agg_trip_duration_by_weather"


@pytest.fixture
def database(warehouse) -> str:
    rows = [
        make_trip("quiet", "2023-09-09"),
        make_trip("moved", "2023-07-01"),
        make_trip("undated", None),
    ]
    overwrite_raw_tables(
        warehouse,
        bronze_trips=rows,
        bronze_weather=[weather("2023-07-01")],
        weather_codes=CODES,
    )
    update_models(warehouse)
    database_name = f"cabs_{uuid.uuid4().hex}"
    publish_views(warehouse, database_name)
    return database_name


def _assert_views_match_tables(spark, warehouse, database):
    reader_session = spark.newSession()
    for table_name, (view_name, schema) in VIEWS.items():
        view_df = reader_session.table(f"{database}.{view_name}")
        table_df = warehouse.read(table_name).select(schema.names)
        assert view_df.dtypes == table_df.dtypes
        assert_same_rows(view_df, table_df)


def test_views_reflect_writes_from_another_session(spark, warehouse, database):
    writer_warehouse = Warehouse(spark.newSession(), warehouse.root)
    source_df = make_df(
        writer_warehouse.spark,
        "source_trips",
        [make_trip("moved", "2023-07-02"), make_trip("new")],
    )
    trips.merge_corrections(writer_warehouse.table("bronze_trips"), source_df)
    update_models(writer_warehouse)
    _assert_views_match_tables(spark, warehouse, database)

    publish_views(warehouse, database)
    reader_session = spark.newSession()
    catalog_entries = [
        (table.name, table.tableType)
        for table in reader_session.catalog.listTables(database)
    ]
    assert sorted(catalog_entries) == sorted(
        (view_name, "VIEW") for view_name, _ in VIEWS.values()
    )
    assert (
        "payment_type"
        not in reader_session.table(f"{database}.secure_trips_view").columns
    )
    single_day_df = reader_session.table(f"{database}.trip_weather_joined").filter(
        "trip_date = '2023-09-09'"
    )
    assert "PartitionFilters: [isnotnull(trip_date" in get_physical_plan(single_day_df)


def test_crash_between_table_commit_and_view_update_leaves_view_stale_until_next_run(
    spark, warehouse, database
):
    rows_before = warehouse.read(MART).collect()
    overwrite_raw_tables(warehouse, bronze_trips=[])
    with crash_after_publishing(MART):
        update_models(warehouse)
    assert_same_rows(spark.newSession().table(f"{database}.{MART}"), rows_before)
    update_models(warehouse)
    _assert_views_match_tables(spark, warehouse, database)


def test_load_after_publishing_does_not_reshuffle_or_rewrite_existing_trips(
    spark, tmp_path
):
    rows = [make_wide_trip(f"k{n}") for n in range(600)]
    input_dir = write_tables(
        tmp_path, bronze_trips=rows, source_trips=[*rows, make_wide_trip("late")]
    )
    with measured_work(spark) as metrics:
        actual_df = queries.warehouse_catalog_publish(spark, input_dir)
    assert_matches_definition(actual_df, input_dir, "warehouse_catalog_publish")
    single_pass_bytes = 1.3 * len(rows) * WIDE_TRIP_BYTES
    assert metrics["shuffled_bytes"] < single_pass_bytes
    # Trips are written twice: once to staging and once to the trip-level mart.
    assert metrics["written_bytes"] < 2 * single_pass_bytes


def test_late_arriving_trip_is_appended_to_mart_without_rewriting_partition(
    spark, warehouse, database
):
    folders_before = warehouse.table("trip_weather_joined").current.folders
    trips.load_trips(
        warehouse.table("bronze_trips"),
        make_df(spark, "source_trips", [make_trip("late")]),
    )
    update_models(warehouse)
    assert folders_before < warehouse.table("trip_weather_joined").current.folders
    _assert_views_match_tables(spark, warehouse, database)


def test_invalid_database_name_is_rejected(warehouse):
    with pytest.raises(ValueError, match="database"):
        warehouse.publications.add("cabs; DROP DATABASE other")


def test_register_views_exposes_raw_trips_only_through_secure_view(spark, tmp_path):
    session = spark.newSession()
    register_views(Warehouse(session, tmp_path))
    view_names = {
        table.name for table in session.catalog.listTables() if table.isTemporary
    }
    assert "bronze_trips_secure" in view_names and "bronze_trips" not in view_names


def _count_files_by_day(table) -> dict:
    return {
        day: file_count
        for day, file_count, _ in housekeeping.get_daily_file_stats(
            table.current
        ).collect()
    }


def test_compaction_rewrites_only_partitions_with_too_many_files(spark, warehouse):
    table = warehouse.table("bronze_trips")
    fragmented_day = date(2023, 7, 1)
    unchanged_day = date(2023, 9, 9)
    overwrite_raw_tables(warehouse, bronze_trips=[make_trip("quiet", "2023-09-09")])
    for _ in range(5):
        table.append(
            make_df(
                spark,
                "bronze_trips",
                [make_trip("same"), make_trip("same"), make_trip(None, None)],
            )
        )
    rows_before = table.read().collect()
    unchanged_folders = table.current.covering({unchanged_day}).folders
    with crash_before_publishing("bronze_trips"):
        housekeeping.compact(table)
    assert _count_files_by_day(table) == {unchanged_day: 1, fragmented_day: 5, None: 5}

    max_partition_bytes = max(
        size
        for _, _, size in housekeeping.get_daily_file_stats(table.current).collect()
    )
    assert housekeeping.compact(table, target_bytes=max_partition_bytes // 2 + 1) == 2
    assert max(_count_files_by_day(table).values()) <= 2
    housekeeping.compact(table)
    version = table.version
    assert housekeeping.compact(table) == 0 and table.version == version
    assert (
        _count_files_by_day(table) == {unchanged_day: 1, fragmented_day: 1, None: 1}
        and unchanged_folders <= table.current.folders
    )
    assert_same_rows(table.read(), rows_before)


def test_compaction_preserves_loaded_row_and_key_counts(spark, odd_dir):
    keys_by_day = {}
    loaded_rows = get_reference_rows(
        odd_dir, "trips_incremental_load", "trip_start_timestamp", "unique_key"
    )
    for start, key in loaded_rows:
        keys_by_day.setdefault(start and start.date(), []).append(key)
    actual = queries.trips_table_compaction(spark, odd_dir).collect()
    assert_same_rows(
        ((*row[:3], row.files_after) for row in actual),
        [
            (day, len(keys), len(set(keys) - {None}), 1)
            for day, keys in keys_by_day.items()
        ],
    )
    assert max(row.files_before for row in actual) > 1
