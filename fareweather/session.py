"""Spark session setup for the CLI and tests.

The library works in any session: it uses TIMESTAMP_NTZ and restores any settings it changes.
"""

import sys
import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Jobs and batches repeat the same plans. These two settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column costs about a millisecond per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_settings_lock = threading.RLock()


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, using the master and resources set by ``spark-submit``."""
    builder = SparkSession.builder.appName("fareweather")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for local mode."""
    java_options = ["-XX:+UseParallelGC", "-XX:ReservedCodeCacheSize=512m"]
    if sys.platform == "linux":
        # Without its native library, Hadoop starts a chmod process for every local file.
        java_options.append("-Djdk.lang.Process.launchMechanism=VFORK")
    return get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            # Listing a year of daily partitions on local disk is faster than starting a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            "spark.driver.defaultJavaOptions": " ".join(java_options),
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override settings. A lock stops threads from reverting each other's overrides."""
    with _settings_lock, ExitStack() as restore_stack:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                restore_stack.callback(spark.conf.unset, key)
            else:
                restore_stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield
