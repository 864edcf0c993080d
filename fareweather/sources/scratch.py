"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from fareweather.sources.files import NewFolder

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, scoped: bool = True) -> str:
    """Create an empty folder accessible to all executors and return its path.

    If ``scoped`` and inside a ``scratch_scope``, the folder is deleted when that scope exits.
    Otherwise it is deleted when the application exits.
    """
    folder = NewFolder(spark, _get_checkpoint_dir(spark), "fareweather-")
    if scoped and (scope := _current_scope.get()):
        scope.callback(folder.discard)
    else:
        folder.discard_at_exit()
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a ``with`` block or decorated job when it exits."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(
    rows: DataFrame, compression: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so later reads are cheap and consistent.

    The result uses the ``reader`` session if given, otherwise the session of ``rows``.
    """
    path = create_scratch_folder(rows.sparkSession)
    rows.write.mode("append").parquet(path, compression=compression)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def keeps_only_result[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result, then delete its intermediate scratch folders."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with ExitStack() as scope:
            token = _current_scope.set(scope)
            try:
                result = compute(*args, **kwargs)
            finally:
                _current_scope.reset(token)
            return materialize(result)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
