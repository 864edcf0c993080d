"""End-to-end pipeline, from saved weather responses and the trip feed to tested marts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fareweather.functions.days import DayRange
from fareweather.jobs.incremental import update_models
from fareweather.jobs.setup import load_codes
from fareweather.jobs.trips import load_trips
from fareweather.jobs.weather import (
    BackfillReport,
    IngestReport,
    backfill,
    replay_daily,
)
from fareweather.plans.backfill import BACKFILL_RANGE
from fareweather.plans.layers import StoredLayers
from fareweather.plans.trip_load import LOAD_WINDOW
from fareweather.quality.data_tests import DataTestResult, run_data_tests
from fareweather.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshReport:
    """Results of each stage of a refresh."""

    backfill: BackfillReport
    daily: IngestReport
    trips_appended: int
    models_updated: list[str]
    tests: DataTestResult

    @property
    def status(self) -> str:
        if "failed" in (self.backfill.status, self.daily.status):
            return "failed"
        return "tests_failed" if self.tests.failures else "ok"


def refresh(
    warehouse: Warehouse,
    payloads: DataFrame,
    feed: DataFrame,
    codes: DataFrame | None = None,
    weather_days: DayRange = BACKFILL_RANGE,
    trip_days: DayRange = LOAD_WINDOW,
) -> RefreshReport:
    """Run the weather backfill, daily weather ingest, trip load, model updates and data tests.

    If ``codes`` is omitted, the existing lookup is kept. The first run builds the models
    partitioned by day; later runs rewrite only the changed days. Weather ingest and test failures
    are reported without blocking other stages. An interrupted run can be retried whichever stage
    it reached, and produces the same models.
    """
    if codes is not None:
        load_codes(warehouse, codes)
    return RefreshReport(
        backfill=backfill(warehouse, payloads, weather_days),
        daily=replay_daily(warehouse, payloads),
        trips_appended=load_trips(warehouse.existing("bronze_trips"), feed, trip_days),
        models_updated=update_models(warehouse),
        tests=run_data_tests(StoredLayers(warehouse)),
    )
