"""Full rebuilds of the staging tables and marts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from fareweather.jobs.setup import load_codes
from fareweather.plans.companies import company_names
from fareweather.plans.marts import daily_mart, join_weather
from fareweather.plans.staging import stage_stored_trips, stage_trips, stage_weather
from fareweather.sources.scratch import scratch_scope
from fareweather.sources.tables import WriteDistribution, Table, get_input_versions
from fareweather.sources.warehouse import LAYER_BY_TABLE, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A derived table. ``keeps_days`` means its plan preserves the input's day partitioning.

    ``plan_by_day`` is equivalent to ``plan``, but cheaper when the output is partitioned by day.
    """

    inputs: tuple[str, ...]
    plan: Callable[..., DataFrame]
    keeps_days: bool = False
    plan_by_day: Callable[..., DataFrame] | None = None


# Models are listed in dependency order.
MODELS = {
    "stg_trips": Model(("bronze_trips",), stage_trips, plan_by_day=stage_stored_trips),
    "stg_weather": Model(("bronze_weather", "weather_codes"), stage_weather),
    "trip_weather_joined": Model(
        ("stg_trips", "stg_weather"), join_weather, keeps_days=True
    ),
    "agg_trip_duration_by_weather": Model(("trip_weather_joined",), daily_mart),
}


class ModelBuildError(RuntimeError):
    """Raised when models fail. Failed and ``skipped`` downstream models keep their old tables."""

    def __init__(self, failed: dict[str, Exception], skipped: list[str]):
        super().__init__(f"failed: {failed}; skipped: {skipped}")
        self.failed, self.skipped = failed, skipped


def get_day_partitioning(trips: Table) -> WriteDistribution:
    """Choose the write distribution for day-partitioned output derived row-wise from ``trips``."""
    return (
        WriteDistribution.BY_DAY
        if trips.current.flat
        else WriteDistribution.ALREADY_BY_DAY
    )


def build_model(warehouse: Warehouse, name: str, by_day: bool = False) -> int:
    """Overwrite a model's table and record the input versions it was built from."""
    model = MODELS[name]
    inputs = [warehouse.existing(source) for source in model.inputs]
    plan = model.plan_by_day if by_day and model.plan_by_day else model.plan
    df = plan(*(table.read() for table in inputs))
    input_versions = get_input_versions(inputs)
    distribution = (
        get_day_partitioning(inputs[0])
        if model.keeps_days
        else WriteDistribution.BY_DAY
    )
    row_count = warehouse.table(name).replace(
        df, input_versions, distribution if by_day else WriteDistribution.FLAT
    )
    log.info("built %s with %d row(s)", name, row_count)
    return row_count


def build_models(
    warehouse: Warehouse, codes: DataFrame | None = None, by_day: bool = False
) -> dict[str, int]:
    """Load the weather codes, if given, then rebuild all models and return their row counts.

    Trips are shuffled once, by key. With ``by_day`` they are shuffled by day instead, and only
    potential duplicates by key. The output is then partitioned by day, which speeds up later
    ``update_models`` runs. Failures do not block independent models and are raised at the end.
    """
    if codes is not None:
        load_codes(warehouse, codes)
    row_counts, failed, skipped = {}, {}, []
    for name, model in MODELS.items():
        if any(source in failed or source in skipped for source in model.inputs):
            skipped.append(name)
            continue
        try:
            row_counts[name] = build_model(warehouse, name, by_day)
        except Exception as error:
            log.error("%s failed: %s", name, error)
            failed[name] = error
    if failed:
        raise ModelBuildError(failed, skipped) from next(iter(failed.values()))
    return row_counts


@scratch_scope()
def build_company_names(warehouse: Warehouse, trips: DataFrame | None = None) -> int:
    """Rebuild the company lookup from cleaned ``trips`` or ``stg_trips``; return its row count."""
    trips = warehouse.read("stg_trips") if trips is None else trips
    return warehouse.table("company_names").replace(company_names(trips))


def summarize_models(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored model with its layer, row count and date coverage."""

    def summarize_model(name: str) -> DataFrame:
        table = warehouse.existing(name)
        daily_counts = (
            table.read().groupBy(col(table.layout.day_column).alias("day")).count()
        )
        return daily_counts.select(
            lit(name).alias("model_name"),
            lit(LAYER_BY_TABLE[name]).alias("layer"),
            zeroifnull(F.sum("count")).alias("row_count"),
            count("day").alias("day_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )

    return reduce(DataFrame.unionByName, map(summarize_model, MODELS))
