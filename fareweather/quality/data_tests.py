"""Not-null and uniqueness tests for the raw, staging and mart tables."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from fareweather.plans.layers import Layers
from fareweather.sources.literals import literal_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Expectations:
    """A table's not-null columns and optional unique key."""

    not_null: tuple[str, ...]
    unique: str | None = None

    def tests(self) -> list[tuple[str, str]]:
        unique_tests = [(self.unique, "unique")] if self.unique else []
        return [(column, "not_null") for column in self.not_null] + unique_tests


EXPECTATIONS = {
    "bronze_trips": Expectations(not_null=("unique_key",)),
    "bronze_weather": Expectations(not_null=("weather_date",), unique="weather_date"),
    "stg_trips": Expectations(
        not_null=("unique_key", "trip_date"), unique="unique_key"
    ),
    "stg_weather": Expectations(not_null=("weather_date",), unique="weather_date"),
    "trip_weather_joined": Expectations(
        not_null=("unique_key", "trip_date", "duration_minutes"), unique="unique_key"
    ),
    "agg_trip_duration_by_weather": Expectations(not_null=("trip_date",)),
}

_TEST_KEY = ["table_name", "column_name", "test_name"]


@dataclass(frozen=True)
class DataTestResult:
    """Failure counts for the failing tests, keyed by ``table.column.test``."""

    failures: dict[str, int]

    @property
    def status(self) -> str:
        return "failed" if self.failures else "passed"


def find_table_failures(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Run a table's tests in one scan, returning duplicate values and per-column null counts."""
    null_counts = [
        count_if(isnull(name)).alias(f"null_{name}") for name in expectations.not_null
    ]
    stack_args = [
        f"'{name}', 'not_null', string(NULL), null_{name}"
        for name in expectations.not_null
    ]
    if key := expectations.unique:
        counts = df.groupBy(key).agg(count(key).alias("copies"), *null_counts)
        stack_args.append(
            f"'{key}', 'unique', string({key}), if(copies > 1, copies, 0)"
        )
    else:
        counts = df.agg(*null_counts)
    columns = ("column_name", "test_name", "failing_value")
    stack_expr = expr(f"stack({len(stack_args)}, {', '.join(stack_args)})").alias(
        *columns, "rows"
    )
    failures = counts.select(stack_expr).filter("rows > 0")
    return failures.groupBy(*columns).agg(F.sum("rows").alias("row_count"))


def find_failing_values(layers: Layers) -> DataFrame:
    """Return the values that fail each test, so the data can be fixed."""
    tables = {
        "bronze_trips": layers.bronze("bronze_trips"),
        "bronze_weather": layers.bronze("bronze_weather"),
        "stg_trips": layers.trips(),
        "stg_weather": layers.weather(),
        "trip_weather_joined": layers.joined(),
        "agg_trip_duration_by_weather": layers.daily(),
    }
    table_failures = (
        find_table_failures(tables[name], expectations).select(
            lit(name).alias("table_name"), "*"
        )
        for name, expectations in EXPECTATIONS.items()
    )
    return reduce(DataFrame.unionByName, table_failures)


def summarize_test_results(layers: Layers) -> DataFrame:
    """Return one row per test, pass or fail. ``failures`` counts null rows or duplicated values."""
    failing_values = find_failing_values(layers)
    tests = [
        (name, *test, 0)
        for name, expectations in EXPECTATIONS.items()
        for test in expectations.tests()
    ]
    schema = "table_name string, column_name string, test_name string, failures bigint"
    failure_count = when(col("test_name") == "unique", 1).otherwise(col("row_count"))
    return (
        failing_values.select(*_TEST_KEY, failure_count.alias("failures"))
        .unionByName(literal_table(failing_values.sparkSession, tests, schema))
        .groupBy(*_TEST_KEY)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def run_data_tests(layers: Layers) -> DataTestResult:
    """Run all tests without stopping on failure and return the overall result."""
    failed_tests = (
        summarize_test_results(layers)
        .filter("NOT passed")
        .select(concat_ws(".", *_TEST_KEY), "failures")
    )
    result = DataTestResult(dict(sorted(failed_tests.collect())))
    if result.failures:
        log.warning("failing data tests: %s", result.failures)
    return result
