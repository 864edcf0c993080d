"""Jobs that load trips from the public feed into a raw trip table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, size

from fareweather.functions.days import DayRange
from fareweather.functions.digests import DIGEST_COLUMNS, row_digest
from fareweather.functions.trips import trip_date
from fareweather.jobs.keys import TripKeys, collect_day_set
from fareweather.operators.joins import lookup_join
from fareweather.plans.staging import TRIP_KEY, get_rejected_trips
from fareweather.plans.trip_load import (
    LOAD_WINDOW,
    to_raw_trips,
    get_new_trips,
    starts_in,
)
from fareweather.schemas import BRONZE_TRIPS
from fareweather.sources.scratch import materialize, scratch_scope
from fareweather.sources.tables import Table
from fareweather.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Counts of the trip keys inserted and replaced by a merge."""

    inserted_keys: int
    replaced_keys: int


@scratch_scope()
def load_trips(
    destination: Table, feed: DataFrame, window: DayRange = LOAD_WINDOW
) -> int:
    """Append trips in ``window`` whose key is not yet stored, and return the appended row count."""
    if destination.current:
        new_trips = get_new_trips(feed, destination.read(), window)
    else:
        new_trips = to_raw_trips(feed.filter(starts_in(window)))
    rows_appended = destination.append(new_trips)
    log.info("appended %d row(s) to %s", rows_appended, destination.name)
    return rows_appended


def _find_changed_keys(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new or changed incoming keys, with the dates of their existing rows (``stored_days``).

    Incoming row digests are added and existing ones subtracted, so identical rows cancel out.
    """

    def select_signed_digests(trips: DataFrame, sign: int) -> DataFrame:
        keyed_trips = trips.dropna(subset=TRIP_KEY).withColumn("sign", lit(sign))
        return keyed_trips.select(*TRIP_KEY, "sign", trip_date().alias("day"), *digest)

    digest = row_digest(BRONZE_TRIPS.names)
    sign = col("sign")
    high_sum, low_sum = (
        F.sum(col(name).cast("decimal(20)") * sign) for name in DIGEST_COLUMNS
    )
    is_changed = (F.max(sign) > 0) & (
        (F.sum(sign) != 0) | (high_sum != 0) | (low_sum != 0)
    )
    return (
        select_signed_digests(incoming, 1)
        .union(select_signed_digests(existing, -1))
        .groupBy(*TRIP_KEY)
        .agg(
            is_changed.alias("differs"),
            collect_day_set(col("day"), among=sign < 0).alias("stored_days"),
        )
        .filter("differs")
    )


@scratch_scope()
def merge_corrections(
    destination: Table, feed: DataFrame, window: DayRange = LOAD_WINDOW
) -> MergeReport:
    """Upsert the feed's trips in ``window``, replacing all existing rows of each matching key.

    This applies the corrections that ``load_trips`` skips. Rows with a null key are ignored. Only
    days containing a new or changed key are rewritten; if there are none, nothing is written.
    """
    incoming = to_raw_trips(feed.filter(starts_in(window)))
    observation = Observation()
    is_new = size("stored_days") == 0
    changes = materialize(
        _find_changed_keys(incoming, destination.read()).observe(
            observation,
            count_if(is_new).alias("inserted_keys"),
            count_if(~is_new).alias("replaced_keys"),
        )
    )
    report = MergeReport(**observation.get)
    if report.inserted_keys or report.replaced_keys:
        changed_keys = TripKeys(changes, explode("stored_days"))
        unchanged_rows = changed_keys.drop_from(destination.read(changed_keys.days))
        updates = lookup_join(
            incoming, changes.select(*TRIP_KEY), TRIP_KEY, "left_semi"
        )
        destination.replace_days(unchanged_rows.unionByName(updates), changed_keys.days)
        log.info(
            "rewrote %d day(s) of %s: %s",
            len(changed_keys.days),
            destination.name,
            report,
        )
    return report


def reload_month(destination: Table, feed: DataFrame, year: int, month: int) -> int:
    """Overwrite one month of the table from the feed, and return the number of rows written."""
    days = DayRange.of_month(year, month)
    rows_written = destination.replace_days(
        to_raw_trips(feed.filter(starts_in(days))), set(days)
    )
    log.info(
        "reloaded %d-%02d of %s with %d row(s)",
        year,
        month,
        destination.name,
        rows_written,
    )
    return rows_written


def quarantine_trips(warehouse: Warehouse) -> int:
    """Rebuild ``rejected_trips`` with every raw row rejected during cleaning and its reason."""
    return warehouse.table("rejected_trips").replace(
        get_rejected_trips(warehouse.read("bronze_trips"))
    )
