"""Versioned Parquet tables with atomic commits.

Writing directly to a live Parquet folder exposes partial results to readers, and an interrupted job
leaves them behind. Instead, Spark writes to a new folder under ``data/``, and a numbered manifest
under ``_versions/`` then lists the folders that make up the table. Committed folders are immutable.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from enum import Enum, auto
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, to_date
from pyspark.sql.types import StructType

from fareweather.functions.days import Day, collect_distinct_days, is_in_days
from fareweather.sources.files import Folder, NewFolder
from fareweather.sources.literals import literal_table

_PARTITION_COLUMN = "trip_date"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# How far the table has consumed each input, committed atomically with the data. New markers
# replace all previous ones, which would no longer describe the data.
ProgressMarkers = Mapping[str, int]


class NotNullViolationError(ValueError):
    """A write contained a null in a required column."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed a new version while this one was working from the previous version."""


class WriteDistribution(Enum):
    """How a write to a date-partitioned table distributes its rows across files."""

    # Shuffle by date, then write one partition folder per day.
    BY_DAY = auto()
    # Partition by date without a shuffle, for rows that were read from date partitions.
    ALREADY_BY_DAY = auto()
    # One unpartitioned folder and no shuffle. The first ``replace_days`` rewrites it in full.
    FLAT = auto()


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, non-nullable columns and date partitioning."""

    schema: StructType
    required: tuple[str, ...] = ()
    day_column: str = "trip_date"
    by_day: bool = False


def _is_partition_folder(folder: str) -> bool:
    return folder.rpartition("/")[2].startswith(f"{_PARTITION_COLUMN}=")


def _parse_partition_date(folder: str) -> Day:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of table folders: one version, or the intersection or difference of two."""

    table: "Table"
    folders: frozenset[str]

    def __bool__(self) -> bool:
        return bool(self.folders)

    def __sub__(self, other: "Snapshot") -> "Snapshot":
        return Snapshot(self.table, self.folders - other.folders)

    def __and__(self, other: "Snapshot") -> "Snapshot":
        return Snapshot(self.table, self.folders & other.folders)

    @property
    def flat(self) -> "Snapshot":
        """The unpartitioned folders."""
        return self.covering(())

    def covering(self, days: Collection[Day]) -> "Snapshot":
        """Prune the snapshot to the folders that may contain rows for ``days``."""
        folders = frozenset(
            f
            for f in self.folders
            if not _is_partition_folder(f) or _parse_partition_date(f) in days
        )
        return self if folders == self.folders else Snapshot(self.table, folders)

    @property
    def paths(self) -> list[str]:
        table_path = self.table.path
        return [
            f"{table_path}/{f}" if f.startswith("data/") else f
            for f in sorted(self.folders)
        ]

    def days(self) -> set[Day]:
        """Return the distinct dates that have rows, scanning only the unpartitioned folders."""
        partition_days = {
            _parse_partition_date(folder)
            for folder in self.folders
            if _is_partition_folder(folder)
        }
        if not self.flat:
            return partition_days
        return partition_days | collect_distinct_days(
            self.flat.read(), self.table.layout.day_column
        )

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read all rows, or only those for ``days`` using partition pruning."""
        if days is None:
            return self._rows
        return (
            self.covering(days)
            .read()
            .filter(is_in_days(self.table.layout.day_column, days))
        )

    @cached_property
    def _rows(self) -> DataFrame:
        spark = self.table.spark
        path = self.table.path
        schema = self.table.layout.schema
        if not self:
            return literal_table(spark, [], schema)
        if self.flat and self - self.flat:
            # In a single scan, the many small files would leave the large ones packed in few tasks.
            return self.flat.read().unionByName((self - self.flat).read())
        reader = spark.read.schema(schema)
        if _PARTITION_COLUMN in schema.names and not self.flat:
            reader = reader.option("basePath", f"{path}/data")
        return reader.parquet(*self.paths).selectExpr(*schema.names)


class Table:
    """A table pinned to the version at which it was opened, advanced only by its own writes.

    Every write calls ``on_write`` and then returns the number of rows written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableSpec,
        on_write: Callable[["Table"], None] = lambda _: None,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._on_write = on_write
        self.name = path.rpartition("/")[2]
        self._versions = Folder(spark, f"{path}/_versions")
        manifest_files = [
            name for name in self._versions.names() if name.endswith(".json")
        ]
        self.version = max(
            (int(name.removesuffix(".json")) for name in manifest_files), default=0
        )
        manifest = self._record(self.version)
        self.marks: ProgressMarkers = manifest["marks"]
        self.current = Snapshot(self, frozenset(manifest["folders"]))

    def is_stale(self) -> bool:
        """Return whether another writer has committed a newer version."""
        return self._versions.holds(f"{self.version + 1}.json")

    def at(self, version: int) -> Snapshot:
        """Return the snapshot as of ``version``; version 0 is empty."""
        return Snapshot(self, frozenset(self._record(version)["folders"]))

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        return self.current.read(days)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.mark(self.marks)

    def replace(
        self,
        df: DataFrame,
        markers: ProgressMarkers | None = None,
        filing: WriteDistribution = WriteDistribution.BY_DAY,
    ) -> int:
        """Overwrite the table with ``df``."""
        return self._write(df, (), markers, filing)

    def append(self, df: DataFrame, markers: ProgressMarkers | None = None) -> int:
        """Append ``df`` to the table."""
        return self._write(df, self.current.folders, markers, WriteDistribution.BY_DAY)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[Day],
        markers: ProgressMarkers | None = None,
        filing: WriteDistribution = WriteDistribution.BY_DAY,
    ) -> int:
        """Delete the existing rows for ``days`` and insert ``df``, which may contain any dates."""
        df = df.selectExpr(*self.layout.schema.names)
        if unpartitioned := self.current.flat:
            other_days_df = unpartitioned.read().filter(
                ~is_in_days(self.layout.day_column, days)
            )
            df = df.unionByName(other_days_df)
            filing = WriteDistribution.BY_DAY
        retained = self.current - self.current.covering(days)
        return self._write(df, retained.folders, markers, filing)

    def mark(self, markers: ProgressMarkers) -> None:
        """Commit new progress markers without changing any data."""
        self._publish(set(self.current.folders), markers)

    def link(self, path: str) -> None:
        """Replace the table's contents with external Parquet data, without copying or modifying it."""
        self._publish({Folder(self.spark, path).path}, None)

    def _record(self, version: int) -> dict:
        if version == 0:
            return {"folders": [], "marks": {}}
        return self._versions.read_json(f"{version}.json")

    def _write(
        self,
        df: DataFrame,
        retained_folders: Iterable[str],
        markers: ProgressMarkers | None,
        filing: WriteDistribution,
    ) -> int:
        filing = filing if self.layout.by_day else WriteDistribution.FLAT
        target = NewFolder(self.spark, f"{self.path}/data", "write=")
        try:
            row_count = self._save(df, target.path, filing)
        except Exception:
            target.discard()
            raise
        if row_count == 0:
            target.discard()
            new_folders = []
        elif filing is WriteDistribution.FLAT:
            new_folders = [f"data/{target.name}"]
        else:
            new_folders = [
                f"data/{target.name}/{name}"
                for name in target.names()
                if _is_partition_folder(name)
            ]
        try:
            self._publish({*retained_folders, *new_folders}, markers)
        except ConcurrentWriteError:
            target.discard()
            raise
        return row_count

    def _save(self, df: DataFrame, path: str, filing: WriteDistribution) -> int:
        df = df.selectExpr(*self.layout.schema.names).to(self.layout.schema)
        partition_columns = (
            [] if filing is WriteDistribution.FLAT else [_PARTITION_COLUMN]
        )
        if partition_columns:
            df = df.withColumn(_PARTITION_COLUMN, to_date(self.layout.day_column))
        if filing is WriteDistribution.BY_DAY:
            # Unlike repartition, rebalance splits a skewed date across multiple tasks.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        observation = Observation()
        non_null_counts = [count(name).alias(name) for name in self.layout.required]
        df = df.observe(observation, count(lit(1)).alias("row_count"), *non_null_counts)
        df.write.mode("append").partitionBy(*partition_columns).parquet(path)
        row_count = observation.get["row_count"]
        for name in self.layout.required:
            if null_count := row_count - observation.get[name]:
                raise NotNullViolationError(
                    f"{self.name}.{name} is null in {null_count} row(s)"
                )
        return row_count

    def _publish(self, folders: set[str], markers: ProgressMarkers | None) -> None:
        markers = dict(self.marks if markers is None else markers)
        if not self.version or folders != self.current.folders or markers != self.marks:
            manifest = {"folders": sorted(folders), "marks": markers}
            try:
                self._versions.create_json(f"{self.version + 1}.json", manifest)
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"{self.name} changed; run the job again"
                ) from error
            self.version += 1
            self.marks, self.current = markers, Snapshot(self, frozenset(folders))
        self._on_write(self)


def get_input_versions(inputs: Iterable[Table]) -> ProgressMarkers:
    """Return progress markers holding the current version of each input table."""
    return {table.name: table.version for table in inputs}
