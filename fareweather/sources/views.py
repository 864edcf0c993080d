"""Persistent catalog views that expose the warehouse to other tools.

A view references the folders of one table version without copying data. Those folders are immutable
and the view is redefined atomically, so readers always see a single consistent version.
"""

from fareweather import schemas
from fareweather.sources.files import Folder
from fareweather.sources.tables import Snapshot, Table

# View name and schema for each published table. Raw trips are exposed only via the secure view.
VIEWS = {
    "bronze_trips": ("secure_trips_view", schemas.SECURE_TRIPS),
    "trip_weather_joined": ("trip_weather_joined", schemas.TRIP_WEATHER_JOINED),
    "agg_trip_duration_by_weather": (
        "agg_trip_duration_by_weather",
        schemas.DAILY_MART,
    ),
}


def _build_source_relations(snapshot: Snapshot) -> list[str]:
    sources = [f"parquet.`{path}`" for path in snapshot.flat.paths]
    if partitioned := snapshot - snapshot.flat:
        table_path = snapshot.table.path
        pattern = ",".join(sorted(partitioned.folders))
        sources.append(
            f"parquet.`{table_path}/{{{pattern}}}` WITH (basePath = {f'{table_path}/data'!r})"
        )
    return sources


def _create_view(table: Table, database: str) -> None:
    view, schema = VIEWS[table.name]
    types = {field.name: field.dataType.simpleString() for field in schema}
    columns = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in types.items()
    )
    empty_relation = (
        f"(SELECT {', '.join(f'NULL AS {name}' for name in types)} WHERE false)"
    )
    selects = (
        f"SELECT {columns} FROM {source}"
        for source in _build_source_relations(table.current) or [empty_relation]
    )
    name = f"{database}.{view}"
    # CREATE OR REPLACE would drop the view first, leaving it briefly unavailable.
    command = "ALTER" if table.spark.catalog.tableExists(name) else "CREATE"
    table.spark.sql(f"{command} VIEW {name} AS {' UNION ALL '.join(selects)}")


class PublicationRegistry:
    """The databases a warehouse is published to, stored as marker files visible to every job."""

    def __init__(self, registry_folder: Folder):
        self._notes = registry_folder

    def add(self, database: str) -> None:
        if not all(part.isidentifier() for part in database.split(".")):
            raise ValueError(f"{database!r} is not the name of a database")
        if not self._notes.holds(database):
            self._notes.create(database, b"")

    def follow(self, table: Table) -> None:
        """Point the table's views, if it has any, at its current version."""
        for database in self._notes.names() if table.name in VIEWS else ():
            if not database.startswith("."):
                location = f"{self._notes.path}/.{database}"
                table.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location!r}"
                )
                _create_view(table, database)
