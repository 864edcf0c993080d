"""Reader for weather archive responses saved as files, e.g. by a scheduled ``curl`` job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    raise_error,
    regexp_extract,
    to_date,
    try_validate_utf8,
    when,
    xxhash64,
)

from fareweather.schemas import WEATHER_PAYLOADS

_FILE_NAME_PATTERN = r"^(daily|backfill)_(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)"


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``<job>_<first day>_<last day>*.json`` files as ``weather_payloads`` rows.

    The job is ``daily`` or ``backfill``, and ``fetched_at`` is the file's modification time.
    A JSON file with any other name fails the read, so that no response is silently skipped.
    """
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.json")
    file_name = col("_metadata.file_name")
    valid_name = when(file_name.rlike(_FILE_NAME_PATTERN), file_name).otherwise(
        raise_error(concat(lit("not named <job>_<first day>_<last day>: "), file_name))
    )
    job, start_date, end_date = (
        regexp_extract(valid_name, _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    fetched_at = (
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970')"
    )
    return files.select(
        xxhash64(file_name, "modificationTime").alias("payload_id"),
        job.alias("job"),
        lit(None).alias("run_id"),
        expr(fetched_at).alias("fetched_at"),
        to_date(start_date).alias("start_date"),
        to_date(end_date).alias("end_date"),
        lit(200).alias("http_status"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    ).to(WEATHER_PAYLOADS)
