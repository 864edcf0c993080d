"""Tests for creating raw tables, loading the weather code lookup and registering views."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from fareweather.jobs import setup
from fareweather.sources.codes import read_codes_csv, standard_codes
from tests.compare import assert_same_rows
from tests.samples import CODES, make_df, overwrite_raw_tables, make_trip, weather

HEADER = "weather_code,description,category\n"


def test_create_raw_tables_is_idempotent(spark, warehouse):
    trips_df = make_df(
        spark, "bronze_trips", [make_trip("a"), make_trip("a"), make_trip(None, None)]
    )
    weather_df = make_df(spark, "bronze_weather", [weather("2023-07-01")])
    assert setup.create_raw_tables(warehouse) == {
        "bronze_trips": 0,
        "bronze_weather": 0,
    }
    for _ in range(2):
        setup.create_raw_tables(warehouse, trips_df, weather_df)
    setup.create_raw_tables(warehouse)
    assert_same_rows(warehouse.read("bronze_trips"), trips_df)
    assert_same_rows(warehouse.read("bronze_weather"), weather_df)


def test_lookup_csv_overwrites_table_and_preserves_text(spark, warehouse, tmp_path):
    csv_path = tmp_path / "codes.csv"
    csv_path.write_text(
        HEADER + '7,"Hail, ""big""", Ice \n8,"−5 °C\nor less",\n9,a\\,null\n', "utf-8"
    )
    assert setup.load_codes(warehouse, standard_codes(spark)) == 28
    setup.load_codes(warehouse, read_codes_csv(spark, str(csv_path)))
    assert_same_rows(
        warehouse.read("weather_codes"),
        [(7, 'Hail, "big"', " Ice "), (8, "−5 °C\nor less", ""), (9, "a\\", "null")],
    )


# Intentionally invalid CSV files.
@pytest.mark.parametrize(
    "text",
    [
        "weather_code,category,description\n1,Fair,Sun\n",
        HEADER + "one,Sun,Fair\n",
        HEADER + ",Sun,Fair\n",
        HEADER + "1,Sun, all day,Fair\n",
        HEADER + "1,Sun,Fair\n1,Rain,Wet\n",
    ],
)
def test_invalid_lookup_csv_leaves_table_unchanged(spark, warehouse, tmp_path, text):
    overwrite_raw_tables(warehouse, weather_codes=CODES)
    (tmp_path / "codes.csv").write_text(text)
    with pytest.raises((ValueError, PySparkException, Py4JJavaError)):
        setup.load_codes(warehouse, read_codes_csv(spark, str(tmp_path / "codes.csv")))
    assert warehouse.table("weather_codes").version == 1


def test_secure_view_keeps_all_rows_and_excludes_payment_type(spark, warehouse):
    overwrite_raw_tables(
        warehouse,
        bronze_trips=[
            make_trip("a", payment_type=method) for method in ("Cash", "Card")
        ],
    )
    setup.register_views(warehouse)
    first, second = spark.table(setup.SECURE_VIEW).collect()
    assert first == second
    with pytest.raises(AnalysisException):
        spark.sql(f"SELECT payment_type FROM {setup.SECURE_VIEW}")


def test_permanent_secure_view_reflects_catalog_table_inserts(spark):
    trips_df = make_df(spark, "bronze_trips", [make_trip("a")])
    trips_df.write.saveAsTable("catalog_trips")
    setup.create_secure_view(
        spark, "catalog_trips", "catalog_trips_secure", temporary=False
    )
    trips_df.write.insertInto("catalog_trips")
    assert spark.catalog.getTable("catalog_trips_secure").tableType == "VIEW"
    assert spark.table("catalog_trips_secure").count() == 2
