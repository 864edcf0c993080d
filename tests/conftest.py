"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from fareweather.operators.joins import BROADCAST_BYTES_SETTING
from fareweather.operators.skew import HOT_KEY_ROWS_SETTING
from fareweather.session import local_session
from fareweather.sources.warehouse import Warehouse
from tests.odd_tables import make_boundary_value_tables, make_edge_case_tables
from tests.samples import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = local_session(
        8,
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            # Hundreds of tiny plans gain nothing from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def usual_dir() -> str:
    """Tables with a typical proportion of dirty data."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Tables with enough trips to train and evaluate a model."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small edge-case tables with ties, nulls, duplicates and extreme values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory) -> str:
    """A few rows with boundary values for dates and numbers."""
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **make_boundary_value_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["usual_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a session setting for the duration of one test."""
    original_values = {}

    def override_setting(setting: str, value: object) -> None:
        original_values.setdefault(setting, spark.conf.get(setting, None))
        spark.conf.set(setting, str(value))

    yield override_setting
    for setting, value in original_values.items():
        if value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, value)


@pytest.fixture
def as_if_huge(configure) -> None:
    """Force large-table code paths on small data: disable broadcasts and trigger skew handling."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure(BROADCAST_BYTES_SETTING, -1)
    configure(HOT_KEY_ROWS_SETTING, 3)
