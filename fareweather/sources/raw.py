"""Raw input tables, each stored as a ``<name>.parquet`` file or folder under a common root."""

from pyspark.sql import DataFrame, SparkSession

from fareweather import schemas

SCHEMAS = {
    "source_trips": schemas.SOURCE_TRIPS,
    "bronze_trips": schemas.BRONZE_TRIPS,
    "bronze_weather": schemas.BRONZE_WEATHER,
    "weather_batches": schemas.WEATHER_BATCHES,
    "weather_payloads": schemas.WEATHER_PAYLOADS,
    "backfill_runs": schemas.BACKFILL_RUNS,
    "weather_codes": schemas.WEATHER_CODES,
}


class RawTables:
    """Batch and streaming reader for the input tables, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream. By default, each micro-batch reads all new files."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream requires a folder or a glob; this glob also matches a single file.
        return reader.parquet(f"{self.folder}/{{{table_name}.parquet}}")
