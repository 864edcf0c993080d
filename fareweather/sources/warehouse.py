"""Warehouse tables, organised by layer."""

from pyspark.sql import DataFrame, SparkSession

from fareweather import schemas
from fareweather.sources.files import Folder
from fareweather.sources.raw import RawTables
from fareweather.sources.scratch import create_scratch_folder
from fareweather.sources.tables import TableSpec, Table
from fareweather.sources.views import PublicationRegistry

LAYERS = {
    "bronze": {
        "bronze_trips": TableSpec(
            schemas.BRONZE_TRIPS, day_column="trip_start_timestamp", by_day=True
        ),
        # Unpartitioned: with one row per day, each file would be mostly Parquet footer.
        "bronze_weather": TableSpec(
            schemas.BRONZE_WEATHER,
            required=("weather_date",),
            day_column="weather_date",
        ),
        "weather_codes": TableSpec(
            schemas.WEATHER_CODES, required=tuple(schemas.WEATHER_CODES.names)
        ),
    },
    "staging": {
        "stg_trips": TableSpec(schemas.STG_TRIPS, by_day=True),
        "stg_weather": TableSpec(schemas.STG_WEATHER, day_column="weather_date"),
        "company_names": TableSpec(schemas.COMPANY_NAMES),
    },
    "marts": {
        "trip_weather_joined": TableSpec(schemas.TRIP_WEATHER_JOINED, by_day=True),
        "agg_trip_duration_by_weather": TableSpec(schemas.DAILY_MART),
    },
    "quarantine": {
        "rejected_answers": TableSpec(schemas.REJECTED_RESPONSES),
        "rejected_batches": TableSpec(schemas.REJECTED_BATCHES),
        "rejected_trips": TableSpec(schemas.REJECTED_TRIPS),
    },
    "live": {
        "live_weather": TableSpec(
            schemas.LIVE_WEATHER, required=("weather_date",), day_column="weather_date"
        ),
        "live_trip_weather": TableSpec(schemas.LIVE_TRIP_WEATHER, by_day=True),
        "invalid_trips": TableSpec(schemas.STG_TRIPS, by_day=True),
        "release_quality": TableSpec(schemas.RELEASE_QUALITY),
    },
}

LAYER_BY_TABLE = {name: layer for layer, tables in LAYERS.items() for name in tables}


class MissingTableError(LookupError):
    """A required table has not been created yet."""


class Warehouse:
    """All tables under one root folder, stored as ``<root>/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, str(root)).path
        self.publications = PublicationRegistry(
            Folder(spark, f"{self.root}/_published")
        )
        self._open: dict[str, Table] = {}

    def table(self, name: str, like: str | None = None) -> Table:
        """Return the table at its latest version; it is empty if it was never written.

        A custom table takes its layer and spec from the standard table named by ``like``.
        """
        if name not in self._open or self._open[name].is_stale():
            template_name = name if name in LAYER_BY_TABLE or like is None else like
            layer = LAYER_BY_TABLE[template_name]
            path = f"{self.root}/{layer}/{name}"
            spec = LAYERS[layer][template_name]
            self._open[name] = Table(self.spark, path, spec, self.publications.follow)
        return self._open[name]

    def existing(self, name: str) -> Table:
        """Like ``table``, but raise if the table is missing instead of treating it as empty."""
        table = self.table(name)
        if table.version == 0:
            raise MissingTableError(f"{name} has not been created in {self.root}")
        return table

    def read(self, name: str) -> DataFrame:
        return self.existing(name).read()


def create_scratch_warehouse(raw: RawTables, *table_names: str) -> Warehouse:
    """Create a temporary warehouse with ``table_names`` seeded from ``raw``.

    The tables are linked, not copied. Committed data is immutable, so ``raw`` is never modified.
    """
    warehouse = Warehouse(raw.spark, create_scratch_folder(raw.spark))
    for name in table_names:
        warehouse.table(name).link(raw.path(name))
    return warehouse
