"""Jobs that create the raw tables, load the weather code lookup and register the views."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareweather.schemas import SECURE_TRIPS
from fareweather.sources.views import VIEWS
from fareweather.sources.warehouse import LAYER_BY_TABLE, Warehouse

log = logging.getLogger(__name__)

SECURE_VIEW = "bronze_trips_secure"


def create_raw_tables(
    warehouse: Warehouse,
    trips: DataFrame | None = None,
    weather: DataFrame | None = None,
) -> dict[str, int]:
    """Create both raw tables with optional seed data, and return the row count written to each.

    Tables that already contain rows are skipped, so a rerun neither loses nor duplicates data.
    """
    rows_written = {}
    for name, seed_df in {"bronze_weather": weather, "bronze_trips": trips}.items():
        table = warehouse.table(name)
        if seed_df is None or table.current:
            table.create()
            rows_written[name] = 0
        else:
            rows_written[name] = table.replace(seed_df)
    log.info("created %s", rows_written)
    return rows_written


def load_codes(warehouse: Warehouse, codes: DataFrame) -> int:
    """Overwrite the code lookup. Raise on duplicate codes, which would duplicate trips in joins."""
    duplicate = codes.groupBy("weather_code").count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(
            f"weather code {duplicate.weather_code} is listed more than once"
        )
    return warehouse.table("weather_codes").replace(codes)


def create_secure_view(
    spark: SparkSession, table: str, view: str = SECURE_VIEW, temporary: bool = True
) -> DataFrame:
    """Create and return a view of the raw trip ``table`` without the restricted columns.

    The view uses a column allowlist, so columns added to the table later stay hidden. For a
    catalog table, pass ``temporary=False`` and grant general users access to the view only.
    """
    select_list = ", ".join(SECURE_TRIPS.names)
    view_type = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(
        f"CREATE OR REPLACE {view_type} {view} AS SELECT {select_list} FROM {table}"
    )
    return spark.table(view)


def register_views(warehouse: Warehouse, include_raw_trips: bool = False) -> None:
    """Register the current version of every table as a session-scoped temporary view.

    Raw trips are exposed only through the secure view unless ``include_raw_trips`` is set.
    """
    for name in LAYER_BY_TABLE:
        if include_raw_trips or name != "bronze_trips":
            warehouse.table(name).read().createOrReplaceTempView(name)
    secure_trips = warehouse.table("bronze_trips").read().select(SECURE_TRIPS.names)
    secure_trips.createOrReplaceTempView(SECURE_VIEW)


def publish_views(warehouse: Warehouse, database: str) -> list[str]:
    """Publish both marts and the secure view in a catalog database, and return their names.

    Once published, a view is updated by every job that writes its table. Publishing is idempotent.
    Grant general users access to this database; it does not contain the raw trip table.
    """
    tables = [warehouse.existing(name) for name in VIEWS]
    warehouse.publications.add(database)
    for table in tables:
        warehouse.publications.follow(table)
    return [f"{database}.{view}" for view, _ in VIEWS.values()]
