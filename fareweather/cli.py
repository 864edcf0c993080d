"""The command line: one subcommand per job. It prints the job's report as JSON."""

import argparse
import dataclasses
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fareweather.catalog import QUERIES
from fareweather.functions.days import DayRange
from fareweather.jobs import housekeeping, incremental, models, setup, trips, weather
from fareweather.jobs.refresh import refresh
from fareweather.plans.backfill import BACKFILL_RANGE, CHUNK_DAYS
from fareweather.plans.layers import StoredLayers
from fareweather.plans.trip_load import LOAD_WINDOW
from fareweather.quality.data_tests import run_data_tests
from fareweather.session import get_session
from fareweather.sources.answer_files import read_response_files
from fareweather.sources.codes import read_codes_csv, standard_codes
from fareweather.sources.raw import RawTables
from fareweather.sources.tables import Table
from fareweather.sources.warehouse import Warehouse
from fareweather.streaming import marts as live_marts
from fareweather.streaming import monitoring
from fareweather.streaming import trips as live_trips
from fareweather.streaming import weather as live_weather

# Each streaming job, and the input tables that it follows.
STREAMS = {
    "weather": (live_weather.ingest_weather, ["weather_payloads"]),
    "trip-load": (live_trips.load_trips, ["source_trips"]),
    "trip-staging": (live_trips.stage_feed, ["source_trips"]),
    "daily-mart": (live_marts.maintain_daily_mart, ["bronze_trips"]),
    "late-weather": (
        live_marts.join_late_weather,
        ["bronze_trips", "weather_payloads"],
    ),
    "release-quality": (monitoring.watch_releases, ["source_trips"]),
}


class Commands:
    """One method per subcommand. Its docstring is the help text and its result the report."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def _target(self, standard: str) -> Table:
        if self.options.table:
            return self._warehouse.table(self.options.table, like=standard)
        return self._warehouse.existing(standard)

    def _input(self, name: str) -> DataFrame:
        return RawTables(self.spark, self.options.inputs).read(name)

    @property
    def _answers(self) -> DataFrame:
        if self.options.json_files:
            return read_response_files(self.spark, self.options.inputs)
        return self._input("weather_payloads")

    @property
    def _days(self) -> DayRange:
        return DayRange(self.options.start_date, self.options.end_date)

    def setup(self):
        """Create the raw tables, empty or from those in --inputs."""
        names = ("bronze_trips", "bronze_weather") if self.options.inputs else ()
        return setup.create_raw_tables(self._warehouse, *map(self._input, names))

    def load_codes(self):
        """Replace the weather code lookup by a CSV file, or by the standard WMO codes."""
        path = self.options.csv
        codes = read_codes_csv(self.spark, path) if path else standard_codes(self.spark)
        return {"rows": setup.load_codes(self._warehouse, codes)}

    def ingest_weather(self):
        """Merge the archive's answer for the day before --run-date."""
        target = self._target("bronze_weather")
        return weather.ingest_daily(
            self._warehouse, self._answers, self.options.run_date, target
        )

    def backfill_weather(self):
        """Merge the archive's backfill answers for a range of days."""
        chunk_days = self.options.chunk_days
        target = self._target("bronze_weather")
        return weather.backfill(
            self._warehouse, self._answers, self._days, chunk_days, target
        )

    def merge_weather(self):
        """Merge the staged batches of typed weather rows."""
        batches = self._input("weather_batches")
        target = self._target("bronze_weather")
        return weather.merge_batches(self._warehouse, batches, target)

    def load_trips(self):
        """Append the feed's trips whose key is not stored yet."""
        target = self._target("bronze_trips")
        feed = self._input("source_trips")
        return {"rows": trips.load_trips(target, feed, self._days)}

    def merge_corrections(self):
        """Replace stored trips by the feed's current rows of the same key."""
        target = self._target("bronze_trips")
        feed = self._input("source_trips")
        return trips.merge_corrections(target, feed, self._days)

    def reload_month(self):
        """Replace one month of the raw trips from the feed."""
        target = self._target("bronze_trips")
        feed = self._input("source_trips")
        month = self.options.month
        return {"rows": trips.reload_month(target, feed, month.year, month.month)}

    def quarantine_trips(self):
        """Store the raw trip rows that cleaning discards, with the reason."""
        return {"rows": trips.quarantine_trips(self._warehouse)}

    def build(self):
        """Rebuild the staging tables and the marts in full."""
        return models.build_models(self._warehouse, by_day=self.options.by_day)

    def update(self):
        """Bring the staging tables and the marts up to date, rewriting only changed days."""
        return {"updated": incremental.update_models(self._warehouse)}

    def test(self):
        """Run the data tests on the stored tables."""
        return run_data_tests(StoredLayers(self._warehouse))

    def refresh(self):
        """Run the weather backfill, the daily weather, the trip load, the models and the tests."""
        options = self.options
        return refresh(
            self._warehouse,
            self._answers,
            self._input("source_trips"),
            read_codes_csv(self.spark, options.csv) if options.csv else None,
            DayRange(
                options.weather_start_date
                or options.start_date
                or BACKFILL_RANGE.first,
                options.weather_end_date or options.end_date or BACKFILL_RANGE.last,
            ),
            DayRange(
                options.start_date or LOAD_WINDOW.first,
                options.end_date or LOAD_WINDOW.last,
            ),
        )

    def publish(self):
        """Publish both marts and the secure view in a catalog database, and keep them current."""
        return {"views": setup.publish_views(self._warehouse, self.options.database)}

    def compact(self):
        """Merge the small files of a table that is stored by day."""
        table = self._warehouse.existing(self.options.table)
        return {"days": housekeeping.compact(table, self.options.target_bytes)}

    def company_names(self):
        """Rebuild the lookup that unites the spellings of each company's name."""
        return {"rows": models.build_company_names(self._warehouse)}

    def list_superseded(self):
        """List the data folders that no table needs any more. Nothing is removed."""
        return {"folders": housekeeping.find_superseded_folders(self._warehouse)}

    def stream(self):
        """Process the input files that have landed; with --every, keep doing so."""
        job, names = STREAMS[self.options.job]
        raw = RawTables(self.spark, self.options.inputs)
        streams = (raw.stream(name, self.options.files_per_batch) for name in names)
        return job(self._warehouse, *streams, every=self.options.every)

    def query(self):
        """Run a report, a check or a trial run of a job."""
        self._deliver(QUERIES[self.options.name](self.spark, self.options.data))

    def sql(self):
        """Run Spark SQL over the warehouse's tables and the secure view."""
        setup.register_views(self._warehouse, self.options.raw_trips)
        self._deliver(self.spark.sql(self.options.statement))

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(self.options.rows, truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fareweather", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def option(
        *flags: str, **settings: Any
    ) -> Callable[[argparse.ArgumentParser], Any]:
        return lambda command: command.add_argument(*flags, **settings)

    def add(method: Callable, *options: Callable) -> None:
        name = method.__name__.replace("_", "-")
        command = subcommands.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        command.set_defaults(run=method)
        for add_option in options:
            add_option(command)

    day = partial(
        option,
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="default %(default)s",
    )

    def days(usual: DayRange) -> tuple[Callable, Callable]:
        return day("--start-date", default=usual.first), day(
            "--end-date", default=usual.last
        )

    def month(text: str) -> date:
        return date.fromisoformat(f"{text}-01")

    warehouse = option("--warehouse", required=True, help="folder of the stored tables")
    inputs = option("--inputs", required=True, help="folder of the input tables")
    table = option(
        "--table", help="write to this raw table instead; it is created if new"
    )
    ingest = (warehouse, inputs, table)
    json_files = option(
        "--json-files", action="store_true", help="the answers are JSON files"
    )
    run_date = day("--run-date", default=datetime.now(UTC).date())
    chunk_days = option(
        "--chunk-days", type=int, default=CHUNK_DAYS, help="default %(default)s"
    )
    by_day = option(
        "--by-day", action="store_true", help="a folder per day, ready for update"
    )
    codes = option("--csv", help="a code lookup: weather_code,description,category")
    raw_trips = option(
        "--raw-trips", action="store_true", help="also offer bronze_trips in full"
    )
    delivery = (
        option("--output", help="write the result as Parquet to this new folder"),
        option("--rows", type=int, default=50, help="rows to show without --output"),
    )
    add(
        Commands.setup,
        warehouse,
        option("--inputs", help="folder of raw tables to start from"),
    )
    add(Commands.load_codes, warehouse, codes)
    add(Commands.ingest_weather, *ingest, json_files, run_date)
    add(
        Commands.backfill_weather,
        *ingest,
        json_files,
        *days(BACKFILL_RANGE),
        chunk_days,
    )
    add(Commands.merge_weather, *ingest)
    add(Commands.load_trips, *ingest, *days(LOAD_WINDOW))
    add(Commands.merge_corrections, *ingest, *days(LOAD_WINDOW))
    add(Commands.reload_month, *ingest, option("month", type=month, metavar="YYYY-MM"))
    add(Commands.quarantine_trips, warehouse)
    add(Commands.build, warehouse, by_day)
    add(Commands.update, warehouse)
    add(Commands.test, warehouse)
    add(
        Commands.refresh,
        warehouse,
        inputs,
        json_files,
        codes,
        day(
            "--start-date",
            help=f"first day of trips and weather; for trips {LOAD_WINDOW.first}",
        ),
        day(
            "--end-date",
            help=f"last day of trips and weather; default {LOAD_WINDOW.last}",
        ),
        day(
            "--weather-start-date",
            help=f"default --start-date, or else {BACKFILL_RANGE.first}",
        ),
        day(
            "--weather-end-date",
            help=f"default --end-date, or else {BACKFILL_RANGE.last}",
        ),
    )
    add(
        Commands.publish,
        warehouse,
        option("--database", required=True, help="created if new"),
    )
    add(
        Commands.compact,
        warehouse,
        option("--table", default="bronze_trips", help="default %(default)s"),
        option("--target-bytes", type=int, default=housekeeping.TARGET_FILE_BYTES),
    )
    add(Commands.company_names, warehouse)
    add(Commands.list_superseded, warehouse)
    add(
        Commands.stream,
        option("job", choices=STREAMS),
        warehouse,
        inputs,
        option(
            "--every", help='look for new files at this interval, such as "5 minutes"'
        ),
        option("--files-per-batch", type=int, help="default: all that have landed"),
    )
    add(
        Commands.query,
        option(
            "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
        ),
        option("--data", required=True, help="a warehouse or a folder of input tables"),
        *delivery,
    )
    add(Commands.sql, option("statement"), warehouse, raw_trips, *delivery)
    return parser


def _described(report: Any) -> Any:
    """A report as plain values, with the status of each stage that has one."""
    if not dataclasses.is_dataclass(report):
        return str(report)
    status = {"status": report.status} if hasattr(report, "status") else {}
    return status | vars(report)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand. The exit status is 1 if the job or a data test failed."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fareweather").setLevel(logging.INFO)
    report = options.run(Commands(get_session(), options))
    if report is None:
        return 0
    fields = _described(report) if dataclasses.is_dataclass(report) else report
    status = getattr(report, "status", "ok")
    print(json.dumps({"status": status, **fields}, default=_described))
    return int(status in ("failed", "tests_failed"))
