"""Utilities for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareweather.sources.files import Folder
from fareweather.sources.scratch import create_scratch_folder

type Batches = Iterable[pa.RecordBatch]
type Columns = Sequence[pa.Array | np.ndarray | Sequence]

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def _distribute_package(spark: SparkSession) -> None:
    """Send the library's code to the executors, once per application."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark, scoped=False))
    zip_name = f"{uuid.uuid4()}.zip"
    folder.create(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, batch_fn: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to each partition. It must yield batches of columns matching ``schema``."""
    _distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in batch_fn(batch for batch in batches if batch.num_rows):
            if len(columns):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        # The worker is reused across tasks and would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def filter_by_text(df: DataFrame, predicate: Callable[[str], bool]) -> DataFrame:
    """Return rows whose ``text`` satisfies ``predicate``, unchanged. Null is tested as empty text."""

    def filter_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_by_bytes(batches, "text"):
            texts = (
                text or b""
                for text in batch["text"].cast(pa.large_binary()).to_pylist()
            )
            yield batch.filter(
                [predicate(text.decode(errors="replace")) for text in texts]
            ).columns

    return map_batches(df, filter_batches, df.schema.toDDL())


def split_by_bytes(
    batches: Batches, column: str, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a string or binary column holds at most ``max_bytes`` plus one value."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        yield from split_by_key(batch, end_offsets // max_bytes)


def split_by_key(batch: pa.RecordBatch, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a batch wherever the key changes."""
    for start, end in pairwise([*run_starts(keys), len(keys)]):
        yield batch.slice(start, end - start)


def coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches to at least ``min_rows`` rows. The last may be smaller."""
    pending_batches, row_count = [], 0
    for batch in batches:
        pending_batches.append(batch)
        row_count += batch.num_rows
        if row_count >= min_rows:
            combined_batch = pa.concat_batches(pending_batches)
            pending_batches = []
            row_count = 0
            yield combined_batch
    if row_count:
        yield pa.concat_batches(pending_batches)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no key spans two batches."""
    pending_batches = []
    for batch in batches:
        if last_group_start := run_starts(batch[key].to_numpy())[-1]:
            yield pa.concat_batches(
                [*pending_batches, batch.slice(0, last_group_start)]
            )
            pending_batches = []
        pending_batches.append(batch.slice(last_group_start))
    if pending_batches:
        yield pa.concat_batches(pending_batches)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat index ``i`` ``counts[i]`` times; return the indices and zero-based repeat numbers."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
