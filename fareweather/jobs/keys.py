"""Row-level trip updates for tables partitioned by day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, struct, when

from fareweather.functions.days import Day
from fareweather.functions.trips import is_valid, trip_date
from fareweather.operators.joins import lookup_join, estimate_size_bytes
from fareweather.plans.staging import TRIP_KEY, select_change_image
from fareweather.sources.scratch import materialize
from fareweather.sources.tables import ProgressMarkers, Snapshot, Table


class TripKeys:
    """A set of trip keys and the ``days`` they fall on. Key matching is null-safe.

    The keys are materialized and sized once, and broadcast only if they fit the threshold. A
    trip's day defaults to its start date; pass ``day`` to override it.
    """

    def __init__(self, trips: DataFrame, day: Column | None = None):
        day = trip_date() if day is None else day
        keys_with_day = materialize(
            trips.select(*TRIP_KEY, day.alias("day")).distinct()
        )
        self._keys = keys_with_day.select(*TRIP_KEY)
        # Safe to collect: one row per day, regardless of the number of keys.
        bytes_by_day = dict(
            keys_with_day.groupBy("day").agg(estimate_size_bytes(self._keys)).collect()
        )
        self._bytes = sum(bytes_by_day.values())
        self.days: set[Day] = set(bytes_by_day)

    def pick_from(self, trips: DataFrame) -> DataFrame:
        """Return the trips that match one of these keys (semi join)."""
        return self._join(trips, "left_semi")

    def drop_from(self, trips: DataFrame) -> DataFrame:
        """Return the trips that match none of these keys (anti join)."""
        return self._join(trips, "left_anti")

    def fetch_from(self, snapshot: Snapshot) -> DataFrame:
        """Like ``pick_from``, but optimized for a large table containing few of the keys.

        A first pass scans two columns to find the matching keys, so full rows are read only from
        their day partitions and can usually be joined without a shuffle.
        """
        if not snapshot:
            return snapshot.read()
        matched_keys = TripKeys(self.pick_from(snapshot.read()))
        return matched_keys.pick_from(snapshot.read(matched_keys.days))

    def _join(self, trips: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            trips,
            self._keys,
            TRIP_KEY,
            how,
            nulls_match=True,
            measured_bytes=self._bytes,
        )


def collect_day_set(day: Column, among: Column | None = None) -> Column:
    """Aggregate distinct days, optionally filtered by ``among``. A struct wrapper retains nulls."""
    day_struct = struct(day.alias("day"))
    return collect_set(day_struct if among is None else when(among, day_struct))["day"]


def apply_changes(staged: Table, changes: DataFrame, markers: ProgressMarkers) -> None:
    """Merge the materialized output of ``get_changed_records`` into the staged trips.

    Only days with updated or deleted trips are rewritten. Insert-only days are appended to.
    """
    removed_keys = TripKeys(select_change_image(changes, "before").filter(is_valid()))
    unchanged = removed_keys.drop_from(staged.read(removed_keys.days))
    upserts = select_change_image(changes, "after").filter(is_valid())
    staged.replace_days(unchanged.unionByName(upserts), removed_keys.days, markers)
