"""Helpers for collecting Spark I/O and shuffle metrics for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import SparkSession


def _iter_stages(spark: SparkSession) -> Iterator:
    """Yield stage data from the application's status store, most recent first."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        sc.statusStore().stageList(None, False, False, empty_quantiles, None).iterator()
    )
    while stages.hasNext():
        yield stages.next()


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with the block's stage metrics after it completes.

    Keys: ``read`` (input rows), ``shuffled`` (shuffle rows), ``shuffled_bytes``, ``written_bytes``.
    """
    last_stage_id = next((stage.stageId() for stage in _iter_stages(spark)), -1)
    metrics = Counter()
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > last_stage_id, _iter_stages(spark)
    ):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics.update(
            shuffled_bytes=stage.shuffleWriteBytes(), written_bytes=stage.outputBytes()
        )
