"""Schemas of the input and warehouse tables. Timestamps are TIMESTAMP_NTZ values in UTC."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT, TIMESTAMP = StringType(), TimestampNTZType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def _select_fields(schema: StructType, names: Iterable[str]) -> list[StructField]:
    return [schema[name] for name in names]


def _drop_fields(schema: StructType, *names: str) -> list[StructField]:
    return [field for field in schema if field.name not in names]


CENSUS_TRACTS = ("pickup_census_tract", "dropoff_census_tract")
ROUTE_COLUMNS = ("pickup_community_area", "dropoff_community_area")
MONEY_COLUMNS = ("fare", "tips", "tolls", "extras", "trip_total")
COORDINATES = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)

BRONZE_TRIPS = StructType(
    _fields(
        unique_key=TEXT,
        taxi_id=TEXT,
        trip_start_timestamp=TIMESTAMP,
        trip_end_timestamp=TIMESTAMP,
        trip_seconds=LONG,
        trip_miles=DOUBLE,
        pickup_census_tract=TEXT,
        dropoff_census_tract=TEXT,
        pickup_community_area=LONG,
        dropoff_community_area=LONG,
        fare=DOUBLE,
        tips=DOUBLE,
        tolls=DOUBLE,
        extras=DOUBLE,
        trip_total=DOUBLE,
        payment_type=TEXT,
        company=TEXT,
        pickup_latitude=DOUBLE,
        pickup_longitude=DOUBLE,
        dropoff_latitude=DOUBLE,
        dropoff_longitude=DOUBLE,
        pickup_location=TEXT,
        dropoff_location=TEXT,
    )
)

SOURCE_TRIPS = StructType(
    [StructField(f.name, LONG) if f.name in CENSUS_TRACTS else f for f in BRONZE_TRIPS]
    + _fields(published_at=TIMESTAMP)
)

BRONZE_WEATHER = StructType(
    _fields(
        weather_date=DATE,
        temperature_2m_max_c=DOUBLE,
        temperature_2m_min_c=DOUBLE,
        temperature_2m_mean_c=DOUBLE,
        precipitation_sum_mm=DOUBLE,
        rain_sum_mm=DOUBLE,
        snowfall_sum_cm=DOUBLE,
        wind_speed_10m_max_kmh=DOUBLE,
        wind_gusts_10m_max_kmh=DOUBLE,
        weather_code=LONG,
        weather_description=TEXT,
        shortwave_radiation_sum_mj=DOUBLE,
        ingestion_timestamp=TIMESTAMP,
        data_source=TEXT,
    )
)

WEATHER_MEASURES = tuple(
    field.name for field in BRONZE_WEATHER if field.dataType == DOUBLE
)

WEATHER_BATCHES = StructType(_fields(batch_id=LONG) + BRONZE_WEATHER.fields)

WEATHER_PAYLOADS = StructType(
    _fields(
        payload_id=LONG,
        job=TEXT,
        run_id=LONG,
        fetched_at=TIMESTAMP,
        start_date=DATE,
        end_date=DATE,
        http_status=INT,
        body=TEXT,
    )
)

BACKFILL_RUNS = StructType(
    _fields(
        run_id=LONG,
        started_at=TIMESTAMP,
        start_date=DATE,
        end_date=DATE,
        chunk_days=INT,
    )
)

WEATHER_CODES = StructType(_fields(weather_code=LONG, description=TEXT, category=TEXT))

STG_TRIPS = StructType(
    _drop_fields(BRONZE_TRIPS, *CENSUS_TRACTS, "pickup_location", "dropoff_location")
    + _fields(trip_date=DATE)
)

STG_WEATHER = StructType(
    _drop_fields(
        BRONZE_WEATHER,
        "shortwave_radiation_sum_mj",
        "ingestion_timestamp",
        "data_source",
    )
    + _fields(weather_category=TEXT, shortwave_radiation_sum_mj=DOUBLE)
)

# The columns used to identify and validate a trip.
TRIP_CORE_COLUMNS = (
    "unique_key",
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
)

TRIP_WEATHER_JOINED = StructType(
    _select_fields(STG_TRIPS, TRIP_CORE_COLUMNS)
    + _fields(trip_date=DATE, duration_minutes=DOUBLE)
    + _select_fields(
        STG_TRIPS,
        (*MONEY_COLUMNS, "payment_type", "company", *ROUTE_COLUMNS, *COORDINATES),
    )
    + _drop_fields(STG_WEATHER, "weather_date")
)

# These columns and trip_date define the grain of the daily mart.
DAILY_MART_WEATHER = (
    "weather_code",
    "weather_description",
    "weather_category",
    "temperature_2m_mean_c",
    "precipitation_sum_mm",
    "rain_sum_mm",
    "snowfall_sum_cm",
    "wind_speed_10m_max_kmh",
    "wind_gusts_10m_max_kmh",
)

DAILY_MART = StructType(
    _fields(trip_date=DATE)
    + _select_fields(STG_WEATHER, DAILY_MART_WEATHER)
    + _fields(
        trip_count=LONG,
        avg_duration_minutes=DOUBLE,
        min_duration_minutes=DOUBLE,
        max_duration_minutes=DOUBLE,
        avg_trip_miles=DOUBLE,
        avg_trip_total=DOUBLE,
    )
)

# The raw trip columns exposed to unprivileged users.
SECURE_TRIPS = StructType(_drop_fields(BRONZE_TRIPS, "payment_type"))

COMPANY_NAMES = StructType(
    _fields(
        company=TEXT,
        standard_name=TEXT,
        trip_count=LONG,
        group_spellings=LONG,
        group_trips=LONG,
        group_taxis=LONG,
    )
)

REJECTED_TRIPS = StructType(STG_TRIPS.fields + _fields(reason=TEXT))

REJECTED_RESPONSES = StructType(WEATHER_PAYLOADS.fields + _fields(status=TEXT))

REJECTED_BATCHES = StructType(_fields(batch_id=LONG, status=TEXT, batch_rows=LONG))

LIVE_WEATHER = StructType(BRONZE_WEATHER.fields + _fields(payload_id=LONG))

LIVE_TRIP_WEATHER = StructType(
    _fields(
        unique_key=TEXT,
        trip_date=DATE,
        duration_minutes=DOUBLE,
        payload_id=LONG,
        precipitation_sum_mm=DOUBLE,
        snowfall_sum_cm=DOUBLE,
        weather_category=TEXT,
    )
)

RELEASE_QUALITY = StructType(
    _fields(
        published_at=TIMESTAMP,
        row_count=LONG,
        null_key_rows=LONG,
        null_start_rows=LONG,
        invalid_rows=LONG,
        late_rows=LONG,
    )
)
