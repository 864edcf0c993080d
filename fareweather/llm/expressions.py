"""Helpers for array expressions that scale to very long documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it.

    An expression referenced directly inside a lambda is re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine`` function.

    Doubling the stride takes O(n log n) operations; appending in ``aggregate`` would take O(n^2).
    """

    def scan_level(totals: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            totals,
            lambda x, i: when(i >= stride, combine(totals[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(levels, items, scan_level)

    return bind(values, scan)
