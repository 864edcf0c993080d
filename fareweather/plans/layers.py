"""A common interface for reports to read models, whether stored or computed on the fly."""

from pyspark.sql import DataFrame, SparkSession

from fareweather.plans.marts import daily_mart_from_staging, join_weather
from fareweather.plans.staging import stage_trips, stage_weather
from fareweather.sources.files import Folder
from fareweather.sources.raw import RawTables
from fareweather.sources.warehouse import Warehouse


class DerivedLayers:
    """Models computed on the fly from a folder of raw tables.

    Trips include ``TRIP_CORE_COLUMNS``, ``trip_date`` and any additional ``columns`` requested.
    """

    def __init__(self, raw: RawTables):
        self._raw = raw

    def bronze(self, name: str) -> DataFrame:
        return self._raw.read(name)

    def trips(self, *columns: str) -> DataFrame:
        return stage_trips(self.bronze("bronze_trips"), columns)

    def weather(self) -> DataFrame:
        return stage_weather(
            self.bronze("bronze_weather"), self.bronze("weather_codes")
        )

    def joined(self, *columns: str) -> DataFrame:
        return join_weather(self.trips(*columns), self.weather())

    def daily(self, *columns: str) -> DataFrame:
        return daily_mart_from_staging(self.trips(*columns), self.weather())


class StoredLayers:
    """Models read from a warehouse. ``columns`` is ignored because Spark prunes unused columns."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def bronze(self, name: str) -> DataFrame:
        return self._warehouse.read(name)

    def trips(self, *columns: str) -> DataFrame:
        return self._warehouse.read("stg_trips")

    def weather(self) -> DataFrame:
        return self._warehouse.read("stg_weather")

    def joined(self, *columns: str) -> DataFrame:
        return self._warehouse.read("trip_weather_joined")

    def daily(self, *columns: str) -> DataFrame:
        return self._warehouse.read("agg_trip_duration_by_weather")


Layers = DerivedLayers | StoredLayers


def open_layers(spark: SparkSession, folder: str) -> Layers:
    """Return the models for ``folder``, which is either a warehouse or a folder of raw tables."""
    if Folder(spark, str(folder)).holds("bronze/bronze_trips"):
        return StoredLayers(Warehouse(spark, folder))
    return DerivedLayers(RawTables(spark, folder))
