"""Incremental model refreshes that rewrite only the changed days.

Each model commits its input versions together with its data. Pending work is therefore always
derived from the tables themselves, and an interrupted run is safe to retry.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from fareweather.functions.days import Day, collect_distinct_days
from fareweather.jobs.keys import TripKeys, apply_changes
from fareweather.jobs.models import MODELS, build_model, get_day_partitioning
from fareweather.operators.merge import diff_rows
from fareweather.plans.staging import get_changed_records
from fareweather.sources.scratch import materialize, scratch_scope
from fareweather.sources.tables import Table, get_input_versions
from fareweather.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _find_changed_days(source: Table, since_version: int) -> set[Day]:
    """Find days written or deleted in a partitioned table, or whose rows differ in a small one."""
    if since_version == source.version:
        return set()
    before = source.at(since_version)
    after = source.current
    if source.layout.by_day:
        return (after - before).days() | (before - after).days()
    return collect_distinct_days(
        diff_rows(before.read(), after.read()), source.layout.day_column
    )


def refresh_changed_days(
    target: Table, inputs: list[Table], plan: Callable[..., DataFrame]
) -> None:
    """Recompute the days of ``target`` that changed in any input.

    ``plan`` must compute each day using only that day's input rows. Trips must be the first input.
    """
    days = set().union(
        *(_find_changed_days(t, target.marks.get(t.name, 0)) for t in inputs)
    )
    if any(table.name not in target.marks for table in inputs):
        days |= target.current.days()
    if days:
        df = plan(*(table.read(days) for table in inputs))
        target.replace_days(
            df, days, get_input_versions(inputs), get_day_partitioning(inputs[0])
        )
    else:
        target.mark(get_input_versions(inputs))
    log.info("recomputed %d day(s) of %s", len(days), target.name)


def refresh_changed_trips(
    target: Table,
    trips: Table,
    weather: Table,
    plan: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Like ``refresh_changed_days``, but optimized for frequent updates with a row-wise ``plan``.

    New trips are appended. A day is rewritten only if a trip was removed or its weather changed.
    """
    processed = trips.at(target.marks.get(trips.name, 0))
    input_versions = get_input_versions([trips, weather])
    unchanged = trips.current & processed
    added = trips.current - processed
    days = (processed - unchanged).days()
    if unchanged:
        days |= _find_changed_days(weather, target.marks[weather.name])
    if days or added:
        df = plan(added.read().unionByName(unchanged.read(days)), weather.read())
        target.replace_days(df, days, input_versions, get_day_partitioning(trips))
    else:
        target.mark(input_versions)


def _restage_trips(staged: Table, bronze: Table) -> None:
    """Rerun deduplication, across all days, for each key with added or removed bronze rows."""
    before = bronze.at(staged.marks[bronze.name])
    after = bronze.current
    added = (after - before).read()
    removed = (before - after).read()
    unchanged = TripKeys(added.unionByName(removed)).fetch_from(before & after)
    changes = materialize(get_changed_records(unchanged, added, removed))
    apply_changes(staged, changes, get_input_versions([bronze]))


@scratch_scope()
def update_models(warehouse: Warehouse) -> list[str]:
    """Refresh models incrementally, matching a full rebuild; return the updated model names."""
    updated_models = []
    for name, model in MODELS.items():
        target = warehouse.table(name)
        inputs = [warehouse.existing(source) for source in model.inputs]
        processed_versions = [target.marks.get(table.name) for table in inputs]
        if processed_versions == [table.version for table in inputs]:
            # A previous run may have stopped after committing the table but before updating its view.
            warehouse.publications.follow(target)
            continue
        if name == "stg_weather" or not all(processed_versions):
            build_model(warehouse, name, by_day=True)
        elif name == "stg_trips":
            _restage_trips(target, *inputs)
        elif name == "trip_weather_joined":
            refresh_changed_trips(target, *inputs, model.plan)
        else:
            refresh_changed_days(target, inputs, model.plan)
        updated_models.append(name)
    return updated_models
