"""Point-in-time daily metrics as of each past release of the feed.

Releases are not replayed. A trip record is effective from the release that made it the latest until
the release that superseded it. These deltas are summed per day, then accumulated across releases.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from fareweather.functions.days import DayRange
from fareweather.functions.trips import is_valid, trip_date
from fareweather.operators.joins import lookup_join
from fareweather.operators.ordered import add_running_totals
from fareweather.plans.staging import OTHER_CATEGORY, TRIP_KEY, get_dedup_order
from fareweather.plans.trip_load import LOAD_WINDOW, starts_in
from fareweather.sources.scratch import keeps_only_result, materialize


def _compute_trip_deltas(feed: DataFrame) -> DataFrame:
    """Return net changes in trips and seconds per release time (``moment``) and ``trip_date``."""

    def with_sign(record_col: str, sign: int) -> Column:
        return col(record_col).withField("sign", lit(sign))

    # Applied after aggregation, so a key has one row per release regardless of feed duplicates.
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("moment")
    return (
        feed.groupBy(*TRIP_KEY, col("published_at").alias("moment"))
        .agg(F.max(struct(*get_dedup_order(columns=()))).alias("record"))
        .withColumn("after", F.max("record").over(trip_window))
        .withColumn("before", lag("after").over(trip_window))
        .select("moment", inline(array(with_sign("after", 1), with_sign("before", -1))))
        .filter(is_valid())
        .groupBy("moment", trip_date().alias("trip_date"))
        .agg(
            F.sum("sign").alias("trips"),
            F.sum(col("trip_seconds").cast("decimal(19)") * col("sign")).alias(
                "seconds"
            ),
        )
    )


def _assign_release_numbers(feed: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each ``moment`` with ``is_release`` and the first ``release_no`` at or after it."""
    releases = feed.selectExpr("published_at AS moment", "1 AS is_release")
    by_timestamp = releases.union(changes.selectExpr("moment", "0")).groupBy("moment")
    flagged = materialize(by_timestamp.agg(F.max("is_release").alias("is_release")))
    release_counts = add_running_totals(flagged, "moment", {"so_far": "is_release"})
    return materialize(
        release_counts.withColumn("release_no", expr("so_far - is_release"))
    )


@keeps_only_result
def figures_as_known(
    feed: DataFrame,
    reports: DataFrame,
    codes: DataFrame,
    window: DayRange = LOAD_WINDOW,
) -> DataFrame:
    """Return trip count, mean duration and weather per release (``as_of``) and day with trips.

    Weather comes from the latest of the daily ``reports`` fetched as of that release, or is null.
    """
    report = struct("fetched_at", "payload_id", "precipitation_sum_mm", "weather_code")
    weather_changes = reports.filter(window.holds_day(col("weather_date"))).select(
        col("fetched_at").alias("moment"),
        col("weather_date").alias("trip_date"),
        report.alias("report"),
    )
    trip_changes = _compute_trip_deltas(feed.filter(starts_in(window)))
    changes = materialize(
        trip_changes.unionByName(weather_changes, allowMissingColumns=True)
    )
    release_lookup = _assign_release_numbers(feed, changes)
    releases = release_lookup.filter("is_release = 1").selectExpr(
        "release_no", "moment AS as_of"
    )

    day_window = Window.partitionBy("trip_date").orderBy("release_no")
    versions = (
        lookup_join(changes, release_lookup, ["moment"], "inner")
        .groupBy("trip_date", "release_no")
        .agg(
            F.sum(F.sum("trips")).over(day_window).alias("trip_count"),
            F.sum(F.sum("seconds")).over(day_window).alias("seconds"),
            F.max(F.max("report")).over(day_window).alias("report"),
            lead("release_no", default=releases.count())
            .over(day_window)
            .alias("next_no"),
        )
        .filter("trip_count > 0 AND release_no < next_no")
        .select("*", "report.*")
    )
    enriched = lookup_join(versions, codes, ["weather_code"], "left")
    snapshots = enriched.withColumn(
        "release_no", expr("explode(sequence(release_no, next_no - 1))")
    )
    category = when(isnotnull("report"), coalesce("category", lit(OTHER_CATEGORY)))
    return lookup_join(snapshots, releases, ["release_no"], "inner").select(
        "as_of",
        "trip_date",
        "trip_count",
        (col("seconds").cast("double") / col("trip_count") / 60).alias(
            "avg_duration_minutes"
        ),
        "payload_id",
        "precipitation_sum_mm",
        category.alias("weather_category"),
    )
