"""Numeric expressions that handle NaN, infinity and rounding ties."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    from_json,
    greatest,
    least,
    lit,
    zeroifnull,
)


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null maps to ``low`` and NaN maps to ``high``."""
    return least(greatest(value, lit(low)), lit(high))


def ceil_div(count: Column, divisor: int) -> Column:
    """Return ``count / divisor`` rounded up, using integer arithmetic."""
    return call_function("div", count + (divisor - 1), lit(divisor))


def doubles(values: Iterable[float]) -> Column:
    """Build a constant array of doubles, avoiding the JVM call per element that ``lit`` makes."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def has_multiple_values(value: Column) -> Column:
    """Check whether a group contains more than one distinct value.

    Variance is unreliable for this check, as it can be slightly above zero for identical doubles.
    """
    return F.min(value) < F.max(value)


def money_sum(column: str) -> Column:
    """Sum a group's finite amounts so that a refund cancels its fare exactly.

    Returns a struct for ``money_total`` to combine. ``exact`` is the decimal sum of amounts with up
    to 6 decimal places; ``rest`` is the floating-point sum of those exceeding that scale or range.
    """
    cents = f"rint({column} * 100)"
    decimal = f"try_cast({column} AS decimal(24, 6))"
    fits_cents = f"(abs({column}) < 1e4 AND {cents} / 100 = {column})"
    fits_decimal = f"double({decimal}) <=> {column}"
    cents_sum = f"sum(if({fits_cents}, bigint({cents}), 0))"
    decimal_sum = f"sum(if(NOT {fits_cents} AND {fits_decimal}, {decimal}, NULL))"
    needs_float = (
        f"NOT {fits_cents} AND NOT {fits_decimal} AND abs({column}) < double('inf')"
    )
    exact_sum = f"{cents_sum} * 0.01 + coalesce({decimal_sum}, 0)"
    return expr(
        f"struct({exact_sum} AS exact, sum(if({needs_float}, {column}, 0)) AS rest)"
    )


def money_total(column: str) -> Column:
    """Aggregate ``money_sum`` structs into a double total, or 0 if there are none."""
    return zeroifnull(F.sum(f"{column}.exact").cast("double") + F.sum(f"{column}.rest"))


def exact_mean(column: str) -> Column:
    """Compute an order-independent group mean, rounded to 2 decimals with ties away from zero.

    Floating-point sums depend on row order, which can change how a mean on a half cent rounds.
    Values are therefore summed exactly: small whole-cent values (nearly all) as integers, and the
    rest as decimals with scale 6. The quotient is truncated toward zero at 6 places, which never
    affects rounding. NaN, infinities and values that would overflow the decimal are summed
    separately and propagate to the mean as in floating-point arithmetic.
    """
    count = f"count({column})"
    cents = f"rint({column} * 100)"
    fits_cents = f"(abs({column}) < 1e4 AND {cents} / 100 = {column})"
    fits_decimal = f"abs({column}) < 1e18"
    cents_sum = f"sum(if({fits_cents}, bigint({cents}), 0))"
    decimal_sum = f"sum(if({fits_decimal} AND NOT {fits_cents}, cast({column} AS decimal(24, 6)), NULL))"
    total = f"({cents_sum} * 0.01 + coalesce({decimal_sum}, 0))"
    overflow_sum = f"sum(if({fits_decimal}, NULL, {column}))"
    return expr(f"""CASE
            WHEN {overflow_sum} != 0 THEN ({overflow_sum} + cast({total} AS double)) / {count}
            WHEN {count} > 0
            THEN cast(round(({total} - {total} % ({count} * 0.000001)) / {count}, 2) AS double)
        END""")
