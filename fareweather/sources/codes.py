"""Lookup table mapping weather codes to descriptions and categories."""

from pyspark.sql import DataFrame, SparkSession

from fareweather.schemas import WEATHER_CODES
from fareweather.sources.literals import literal_table

# The WMO present-weather codes that the archive reports, with their description and category.
WMO_WEATHER_CODES = (
    (0, "Clear sky", "Clear"),
    (1, "Mainly clear", "Clear"),
    (2, "Partly cloudy", "Cloudy"),
    (3, "Overcast", "Cloudy"),
    (45, "Fog", "Fog"),
    (48, "Depositing rime fog", "Fog"),
    (51, "Drizzle: Light", "Drizzle"),
    (53, "Drizzle: Moderate", "Drizzle"),
    (55, "Drizzle: Dense", "Drizzle"),
    (56, "Freezing drizzle: Light", "Drizzle"),
    (57, "Freezing drizzle: Dense", "Drizzle"),
    (61, "Rain: Slight", "Rain"),
    (63, "Rain: Moderate", "Rain"),
    (65, "Rain: Heavy", "Rain"),
    (66, "Freezing rain: Light", "Rain"),
    (67, "Freezing rain: Heavy", "Rain"),
    (71, "Snow fall: Slight", "Snow"),
    (73, "Snow fall: Moderate", "Snow"),
    (75, "Snow fall: Heavy", "Snow"),
    (77, "Snow grains", "Snow"),
    (80, "Rain showers: Slight", "Rain"),
    (81, "Rain showers: Moderate", "Rain"),
    (82, "Rain showers: Violent", "Rain"),
    (85, "Snow showers: Slight", "Snow"),
    (86, "Snow showers: Heavy", "Snow"),
    (95, "Thunderstorm: Slight or moderate", "Thunderstorm"),
    (96, "Thunderstorm with slight hail", "Thunderstorm"),
    (99, "Thunderstorm with heavy hail", "Thunderstorm"),
)

# Spreadsheet-style CSV: a header row, quotes escaped by doubling, and significant whitespace.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def standard_codes(spark: SparkSession) -> DataFrame:
    """Return the built-in WMO lookup table, for use when there is no custom lookup file."""
    return literal_table(spark, WMO_WEATHER_CODES, WEATHER_CODES)


def read_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained lookup CSV, failing on a header mismatch or malformed row."""
    codes = spark.read.csv(
        path,
        schema=WEATHER_CODES,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_DIALECT,
    )
    # CSV has no nulls, but Spark reads empty strings as null, so convert them back.
    return codes.fillna("")
