"""Helpers for date ranges, date filters and date chunking."""

import calendar
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_add,
    datediff,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    to_date,
    transform,
    when,
)

# None represents a null date, which is treated as a separate day.
Day = date | None


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``; empty if ``last < first``."""

    first: date
    last: date

    @classmethod
    def of_month(cls, year: int, month: int) -> "DayRange":
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def of_year(cls, year: int) -> "DayRange":
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def day_count(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(self.day_count))

    def holds_day(self, day: Column) -> Column:
        return day.between(self.first, self.last)

    def holds_instant(self, timestamp: Column) -> Column:
        """Check whether a timestamp is in range, leaving it uncast to allow predicate pushdown."""
        start = lit(self.first).cast("timestamp_ntz")
        end = date_add(lit(self.last), 1).cast("timestamp_ntz")
        return (timestamp >= start) & (timestamp < end)

    def each_day(self) -> Column:
        """Explode the range into one row per day."""
        first, last = lit(self.first), lit(self.last)
        return explode(when(first <= last, sequence(first, last)))


def explode_date_chunks(first: Column, last: Column, chunk_days: Column) -> Column:
    """Explode a date range into consecutive chunks ``(chunk_no, chunk_start, chunk_end)``.

    The last chunk may be shorter. A reversed range or ``chunk_days < 1`` produces no rows.
    """
    span = datediff(last, first).cast("long")
    step = chunk_days.cast("long")
    offsets = when((span >= 0) & (step >= 1), sequence(lit(0), span, step))

    def build_chunk(offset: Column, index: Column) -> Column:
        return struct(
            (index + 1).cast("long").alias("chunk_no"),
            date_add(first, offset.cast("int")).alias("chunk_start"),
            date_add(first, least(offset + step - 1, span).cast("int")).alias(
                "chunk_end"
            ),
        )

    return inline(transform(offsets, build_chunk))


def is_in_days(column: str, days: Collection[Day]) -> Column:
    """Check whether a date or timestamp column falls on one of ``days``; never null."""
    date_literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in sorted(filter(None, days))
    )
    is_match = (
        expr(f"date({column}) IN ({date_literals})") if date_literals else lit(False)
    )
    return when(isnull(column), None in days).otherwise(is_match)


def collect_distinct_days(df: DataFrame, column: str) -> set[Day]:
    """Collect the distinct dates in ``column``. The result is small regardless of row count."""
    return {day for (day,) in df.select(to_date(column)).distinct().collect()}
