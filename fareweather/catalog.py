"""Registry of queries by name. Each takes a session and data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareweather.estimation import queries as estimation
from fareweather.jobs import queries as jobs
from fareweather.plans import queries as plans
from fareweather.quality import queries as quality
from fareweather.reports import queries as reports
from fareweather.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, plans, quality, reports, estimation, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
