"""End-to-end CLI tests, from an empty warehouse directory to report output."""

import json

import pytest

from fareweather.cli import main
from tests.compare import assert_same_rows
from tests.samples import (
    make_response,
    make_response_body,
    make_trip,
    weather,
    write_tables,
)


@pytest.fixture
def run(spark, warehouse, tmp_path, capsys):
    """Provide a helper that runs a job on the test warehouse, checks its exit status and returns its report."""
    rainy_body = make_response_body(["2023-07-01"], weather_code=[61])
    source_rows = [
        make_trip("a"),
        make_trip("b", "2023-07-02", trip_seconds=300),
        make_trip(None, "2024-03-01"),
    ]
    input_dir = write_tables(
        tmp_path / "inputs",
        source_trips=source_rows,
        weather_payloads=[
            make_response(1, "2023-07-01", job="backfill", body=rainy_body),
            make_response(2, "2023-07-02"),
            make_response(3, "2023-07-03", http_status=500),
        ],
        weather_batches=[weather("2023-07-04", batch_id=1)],
    )

    def run_job(command: str, exit_status: int = 0) -> dict:
        args = [input_dir if arg == "INPUTS" else arg for arg in command.split()]
        assert main([*args, "--warehouse", warehouse.root]) == exit_status
        return json.loads(capsys.readouterr().out)

    run_job("setup")
    run_job("load-codes")
    return run_job


def test_running_jobs_in_sequence_produces_chart_data(
    spark, warehouse, tmp_path, run, capsys
):
    assert len(run("backfill-weather --inputs INPUTS")["chunks"]) == 7
    assert run("ingest-weather --inputs INPUTS --run-date 2023-07-03")["rows"] == 1
    assert run("merge-weather --inputs INPUTS")["rows"] == 1
    assert run("load-trips --inputs INPUTS")["rows"] == 2
    assert run("build --by-day")["trip_weather_joined"] == 2
    assert run("update")["updated"] == []
    assert run("quarantine-trips")["rows"] == 0
    assert run("test")["status"] == "passed"
    assert run("compact")["days"] == 0
    assert run("company-names")["rows"] == 1
    assert "cabs.secure_trips_view" in run("publish --database cabs")["views"]
    assert len(run("list-superseded")["folders"]) == 2

    output_dir = str(tmp_path / "chart")
    main(
        [
            "query",
            "chart_duration_by_category",
            "--data",
            warehouse.root,
            "--output",
            output_dir,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_dir), [("Rain", 1, 1, 10.0), ("Clear", 1, 1, 5.0)]
    )
    statement = "SELECT sum(trip_seconds) FROM bronze_trips_secure"
    main(["sql", statement, "--warehouse", warehouse.root])
    assert "900" in capsys.readouterr().out


def test_failed_jobs_return_nonzero_exit_status(run):
    ingest_report = run(
        "ingest-weather --inputs INPUTS --run-date 2023-07-04", exit_status=1
    )
    assert ingest_report["rejected"] == {"http_error": 1}
    assert run("reload-month 2024-03 --inputs INPUTS")["rows"] == 1
    refresh_report = run("refresh --inputs INPUTS", exit_status=1)
    assert refresh_report["tests"]["failures"]["stg_trips.unique_key.not_null"] == 1


def test_refresh_loads_requested_date_range_and_reports_backfill_failure(
    warehouse, run, tmp_path
):
    input_dir = write_tables(
        tmp_path / "next_year",
        source_trips=[make_trip("leap", "2024-02-29"), make_trip("before")],
        weather_payloads=[
            make_response(1, "2024-02-29", job="backfill", http_status=500)
        ],
    )
    codes_path = tmp_path / "codes.csv"
    codes_path.write_text("weather_code,description,category\n1,Sun,Fair\n")
    date_args = "--start-date 2024-01-01 --end-date 2024-12-31"
    report = run(
        f"refresh --inputs {input_dir} {date_args} --csv {codes_path}", exit_status=1
    )
    stages = [report, report["backfill"], report["daily"], report["tests"]]
    assert [stage["status"] for stage in stages] == [
        "failed",
        "failed",
        "no_data",
        "passed",
    ]
    assert_same_rows(warehouse.read("stg_trips").select("unique_key"), [("leap",)])
    assert warehouse.read("weather_codes").count() == 1

    folders_before = warehouse.table("trip_weather_joined").current.folders
    assert run("load-trips --inputs INPUTS")["rows"] == 2
    assert "trip_weather_joined" in run("update")["updated"]
    assert folders_before < warehouse.table("trip_weather_joined").current.folders


def test_merge_into_custom_table_and_streaming_load(warehouse, run):
    assert run("merge-corrections --inputs INPUTS --table trial")["inserted_keys"] == 2
    assert warehouse.table("trial", like="bronze_trips").read().count() == 2
    assert run("stream trip-load --inputs INPUTS") == {"status": "ok", "0": 2}


def test_ingest_weather_reads_responses_from_json_files(run, tmp_path):
    (tmp_path / "inputs/daily_2023-08-01_2023-08-01.json").write_text(
        make_response_body(["2023-08-01"])
    )
    assert (
        run("ingest-weather --inputs INPUTS --json-files --run-date 2023-08-02")["rows"]
        == 1
    )
