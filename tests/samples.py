"""Row and table builders for tests. All trips, API responses and weather readings are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fareweather.schemas import DATE, TIMESTAMP
from fareweather.sources.answers import MEASURE_COLUMNS
from fareweather.sources.raw import SCHEMAS
from fareweather.sources.warehouse import Warehouse

CODES = [
    {"weather_code": 1, "description": "Sun, all day", "category": "Fair"},
    {"weather_code": 2, "description": 'Rain ("stair rods")', "category": "Wet"},
    {"weather_code": 3, "description": "Snow, 3–6 cm", "category": "Wintry"},
]

WIDE_TRIP_BYTES = 4000


def make_trip(
    key: str | None, start: str | datetime | None = "2023-07-01 08:00", **others
) -> dict:
    """Build a valid trip row for the source feed or the raw table."""
    return {
        "unique_key": key,
        "taxi_id": "cab",
        "trip_start_timestamp": start,
        "trip_seconds": 600,
        "trip_miles": 2.0,
        "trip_total": 10.0,
        "published_at": "2024-01-02 04:00",
        **others,
    }


def make_wide_trip(
    key: str | None, start: str | datetime | None = "2023-07-01 08:00"
) -> dict:
    """Build a trip with a long random taxi ID, so that shuffling it shows up in shuffle metrics."""
    return make_trip(
        key,
        start,
        taxi_id=random.Random(f"{key}").randbytes(WIDE_TRIP_BYTES // 2).hex(),
    )


def weather(day: str | date | None, **others) -> dict:
    """Build a fair, dry weather row for the raw table or a staged batch."""
    return {
        "weather_date": day,
        "weather_code": 1,
        "weather_description": "As loaded",
        "precipitation_sum_mm": 0.0,
        "ingestion_timestamp": "2024-01-01 06:00",
        "data_source": "test",
        **others,
    }


def make_response_body(days: Sequence, /, **overrides) -> str:
    """Build a JSON response body in which every measure is 1 unless set in ``overrides``."""
    defaults = {name: [1] * len(days) for name in MEASURE_COLUMNS}
    return json.dumps({"daily": {"time": list(days), **defaults, **overrides}})


def make_response(
    payload_id: int, *days: str, rain: float | None = 1.0, **others
) -> dict:
    """Build a valid stored API response to a daily job's request for ``days``."""
    return {
        "payload_id": payload_id,
        "job": "daily",
        "fetched_at": "2024-01-01 06:00",
        "start_date": days[0],
        "end_date": days[-1],
        "http_status": 200,
        "body": make_response_body(days, precipitation_sum=[rain] * len(days)),
        **others,
    }


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to the table's Arrow schema, parsing ISO dates and times. Missing columns are null."""
    parsers = {DATE: date.fromisoformat, TIMESTAMP: datetime.fromisoformat}

    def parse_value(value, data_type):
        return (
            parsers[data_type](value)
            if isinstance(value, str) and data_type in parsers
            else value
        )

    schema = SCHEMAS[table_name]
    records = [
        {f.name: parse_value(row.get(f.name), f.dataType) for f in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def overwrite_raw_tables(warehouse: Warehouse, **tables: Iterable[dict]) -> None:
    """Overwrite the given raw tables in the warehouse."""
    for table_name, rows in tables.items():
        warehouse.table(table_name).replace(make_df(warehouse.spark, table_name, rows))


def append_input_file(folder: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Atomically add a file to an input table, so a streaming reader never sees a partial write."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), table_dir / ".landing")
    (table_dir / ".landing").rename(file_path)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every input table as three files and return the folder. Omitted tables are empty."""
    for table_name in SCHEMAS:
        for part in range(3):
            append_input_file(folder, table_name, tables.get(table_name, [])[part::3])
    return str(folder)
