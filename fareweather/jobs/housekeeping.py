"""Table maintenance jobs. None of them deletes published data."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    to_date,
)

from fareweather.sources.files import Folder
from fareweather.sources.literals import literal_table
from fareweather.sources.tables import WriteDistribution, Snapshot, Table
from fareweather.sources.warehouse import LAYER_BY_TABLE, Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def get_daily_file_stats(snapshot: Snapshot) -> DataFrame:
    """Return the data file count and total bytes per ``trip_date`` without opening any files."""
    spark = snapshot.table.spark
    partitioned = snapshot - snapshot.flat
    if not partitioned:
        return literal_table(spark, [], "trip_date date, files bigint, bytes bigint")
    reader = spark.read.format("binaryFile").option(
        "basePath", f"{snapshot.table.path}/data"
    )
    files_by_day = reader.load(partitioned.paths).groupBy(
        col("trip_date").cast("date").alias("trip_date")
    )
    return files_by_day.agg(count("*").alias("files"), F.sum("length").alias("bytes"))


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact day partitions with too many files for their size; return the number compacted.

    Other partitions are untouched. The rewrite commits atomically and changes no rows, so an
    interrupted run has no effect and compaction is idempotent. Any unpartitioned data is
    partitioned by day first.
    """
    if not table.layout.by_day or target_bytes < 1:
        raise ValueError(
            "compaction needs a table stored by day and a positive file size"
        )
    if table.current.flat:
        table.replace_days(table.at(0).read(), ())
    # Safe to collect: one row per day, regardless of table size.
    target_file_counts = {
        day: target_count
        for day, file_count, size_bytes in get_daily_file_stats(table.current).collect()
        if file_count > (target_count := math.ceil(size_bytes / target_bytes))
    }
    if target_file_counts:
        plan = literal_table(
            table.spark, target_file_counts.items(), "_day date, _files bigint"
        )
        same_day = to_date(table.layout.day_column).eqNullSafe(col("_day"))
        # Assign rows round-robin rather than by content, so a day of identical rows is still split.
        file_index = col("_position") % col("_files")
        repartitioned = (
            table.read(target_file_counts)
            .withColumn("_position", monotonically_increasing_id())
            .join(broadcast(plan), same_day)
            .repartition("_day", file_index)
        )
        table.replace_days(
            repartitioned, target_file_counts, filing=WriteDistribution.ALREADY_BY_DAY
        )
    log.info("compacted %d day(s) of %s", len(target_file_counts), table.name)
    return len(target_file_counts)


def find_superseded_folders(warehouse: Warehouse) -> list[str]:
    """List folders referenced only by old versions that no incremental job still needs.

    Externally linked data and in-progress writes are never listed.
    """
    tables = [warehouse.table(name) for name in LAYER_BY_TABLE]
    superseded = []
    for table in tables:
        retained_versions = {
            table.version,
            *(consumer.marks.get(table.name, 0) for consumer in tables),
        }
        folders = set().union(
            *(table.at(version).folders for version in range(table.version))
        )
        folders.difference_update(
            *(table.at(version).folders for version in retained_versions)
        )
        root = Folder(warehouse.spark, table.path)
        superseded += [
            f"{root.path}/{f}"
            for f in folders
            if f.startswith("data/") and root.holds(f)
        ]
    return sorted(superseded)
