"""Jobs that upsert archive responses and staged batches into the raw weather table by date."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from fareweather.functions.days import Day, DayRange, collect_distinct_days
from fareweather.operators.merge import upsert
from fareweather.plans.backfill import BACKFILL_RANGE, CHUNK_DAYS
from fareweather.plans.weather_ingest import (
    get_net_batch_updates,
    validate_batches,
    prepare_responses,
    to_weather_rows,
)
from fareweather.schemas import WEATHER_BATCHES
from fareweather.sources.answers import is_usable, judge_answers, usable_day_count
from fareweather.sources.scratch import materialize, scratch_scope
from fareweather.sources.tables import Table
from fareweather.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """The number of days merged, and counts of rejected responses or batches by reason."""

    rows: int
    rejected: dict[str, int]

    @property
    def status(self) -> str:
        if self.rows:
            return "ok"
        return "failed" if self.rejected.keys() - {"empty"} else "no_data"


@dataclass(frozen=True)
class BackfillReport(IngestReport):
    """An ingest report that also counts the days merged in each chunk of the date range."""

    chunks: list[tuple[DayRange, int]]


class ScreeningResult(NamedTuple):
    """The latest weather row for each of ``days``, and counts of rejected responses by reason."""

    rows: DataFrame
    days: set[Day]
    rejected: dict[str, int]


def _quarantine_rejects(
    table: Table, rejects: DataFrame, key: str, counts: dict[str, int]
) -> None:
    """Log the rejection counts and append any ``rejects`` not already in the quarantine table."""
    if counts:
        log.warning("set aside in %s: %s", table.name, counts)
        table.append(
            rejects.join(table.read(), key, "left_anti") if table.current else rejects
        )


def validate_responses(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Return the validation status and day count of every response.

    Invalid responses are quarantined in ``rejected_answers`` with their body and rejection reason.
    """
    columns = {"day_count": usable_day_count(), "body": when(~is_usable(), col("body"))}
    validated = materialize(judge_answers(payloads).withColumns(columns).drop("daily"))
    rejects = validated.filter(~is_usable())
    reject_counts = dict(rejects.groupBy("status").count().collect())
    _quarantine_rejects(
        warehouse.table("rejected_answers"), rejects, "payload_id", reject_counts
    )
    return validated.select("payload_id", "status", "day_count")


def screen_responses(
    warehouse: Warehouse, payloads: DataFrame, days: DayRange | None = None
) -> ScreeningResult:
    """Parse responses once, quarantine invalid ones, and deduplicate the rest to one row per day.

    If ``days`` is given, process only rows in that range and invalid responses whose requested
    dates overlap it.
    """
    parsed = prepare_responses(payloads)
    if days is not None:
        overlaps_range = (col("start_date") <= days.last) & (
            col("end_date") >= days.first
        )
        parsed = parsed.filter(
            coalesce(days.holds_day(col("weather_date")), overlaps_range)
        )
    parsed = materialize(parsed)
    # Collects one row per day and one per rejection reason, regardless of the response count.
    status_counts = parsed.groupBy("weather_date", "status").count().collect()
    reject_counts = {
        status: count for day, status, count in status_counts if day is None
    }
    quarantine = warehouse.table("rejected_answers")
    _quarantine_rejects(
        quarantine, parsed.filter(~is_usable()), "payload_id", reject_counts
    )
    weather_rows = to_weather_rows(
        parsed.filter(is_usable()), warehouse.read("weather_codes")
    )
    return ScreeningResult(
        weather_rows, {day for day, _, _ in status_counts if day}, reject_counts
    )


def _merge(target: Table, updates: DataFrame, days: set[Day]) -> None:
    """Upsert one row for each of ``days`` in a single write, skipped if ``days`` is empty."""
    if days:
        target.replace(upsert(target.read(), updates, "weather_date"))
    log.info("merged %d day(s) into %s", len(days), target.name)


def ingest_daily(
    warehouse: Warehouse,
    payloads: DataFrame,
    run_date: date,
    target: Table | None = None,
) -> IngestReport:
    """Run the daily ingest, merging the archive response for the day before ``run_date``.

    In this and the following jobs, ``target`` defaults to the warehouse's ``bronze_weather``.
    """
    yesterday = run_date - timedelta(days=1)
    in_range = lit(yesterday).between(col("start_date"), col("end_date"))
    return replay_daily(
        warehouse, payloads.filter(in_range), target, DayRange(yesterday, yesterday)
    )


@scratch_scope()
def replay_daily(
    warehouse: Warehouse,
    payloads: DataFrame,
    target: Table | None = None,
    days: DayRange | None = None,
) -> IngestReport:
    """Replay the daily runs for ``days`` (all by default) as if they had run sequentially."""
    target = target or warehouse.existing("bronze_weather")
    screened = screen_responses(warehouse, payloads.filter(col("job") == "daily"), days)
    _merge(target, screened.rows, screened.days)
    return IngestReport(len(screened.days), screened.rejected)


@scratch_scope()
def backfill(
    warehouse: Warehouse,
    payloads: DataFrame,
    days: DayRange = BACKFILL_RANGE,
    chunk_days: int = CHUNK_DAYS,
    target: Table | None = None,
) -> BackfillReport:
    """Merge the backfill responses for ``days``, and report row counts per ``chunk_days`` chunk.

    Chunks do not overlap, so they are merged in one write. An interrupted run leaves the target
    unchanged.
    """
    if chunk_days < 1:
        raise ValueError("chunk_days must be at least 1")
    target = target or warehouse.existing("bronze_weather")
    screened = screen_responses(
        warehouse, payloads.filter(col("job") == "backfill"), days
    )
    _merge(target, screened.rows, screened.days)
    chunks = [
        (DayRange(chunk[0], chunk[-1]), len(screened.days.intersection(chunk)))
        for chunk in batched(days, chunk_days)
    ]
    return BackfillReport(len(screened.days), screened.rejected, chunks)


@scratch_scope()
def merge_batches(
    warehouse: Warehouse, batches: DataFrame, target: Table | None = None
) -> IngestReport:
    """Merge typed batches in batch id order, applying each batch atomically.

    A batch with a null or duplicate date is quarantined in ``rejected_batches`` and not merged.
    """
    expected_dtypes = {
        (field.name, field.dataType.simpleString()) for field in WEATHER_BATCHES
    }
    if mismatches := expected_dtypes ^ set(batches.dtypes):
        raise ValueError(f"batches do not fit the weather table: {sorted(mismatches)}")
    target = target or warehouse.existing("bronze_weather")
    rejects = materialize(validate_batches(batches).filter(col("status") != "merged"))
    reject_counts = dict(rejects.groupBy("status").count().collect())
    _quarantine_rejects(
        warehouse.table("rejected_batches"), rejects, "batch_id", reject_counts
    )

    updates = materialize(get_net_batch_updates(batches, rejects))
    days = collect_distinct_days(updates, "weather_date")
    _merge(target, updates, days)
    return IngestReport(len(days), reject_counts)
