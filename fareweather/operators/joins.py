"""Equi-joins for a left side that may be large and skewed."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
)

from fareweather.functions.days import is_in_days
from fareweather.operators.sieve import key_hash, split_by_bloom_filter
from fareweather.operators.skew import find_hot_keys
from fareweather.sources.literals import literal_table
from fareweather.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.fareweather.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_FIELD = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the in-memory size of a flat ``df``, including string data."""
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{_BYTES_PER_FIELD * len(df.columns)}L", *string_sizes])
    return expr(f"coalesce(sum({row_bytes}), 0)")


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on identically named columns, using null-safe equality if ``nulls_match`` is set."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join two large tables (inner, left, semi or anti), salting the hot keys of ``left``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which is not the case when one is an aggregate or a set of distinct keys.
    """
    hot_keys = find_hot_keys(left, keys)
    if hot_keys is None:
        return equi_join(left, right, keys, how, nulls_match)
    salted = hot_keys.salted(left)
    replicated = hot_keys.repeated(right)
    return equi_join(salted, replicated, [*keys, "_salt"], how, nulls_match).drop(
        "_salt"
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
    measured_bytes: int | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, otherwise fall back to ``skew_join``.

    Unless ``measured_bytes`` is given (see ``estimate_size_bytes``), the lookup is scanned once to
    estimate its size, so it should be materialized or cheap to compute. Semi and anti joins shuffle
    only the rows that ``split_by_bloom_filter`` cannot rule out.
    """
    if measured_bytes is None:
        measured_bytes = lookup.agg(estimate_size_bytes(lookup)).first()[0]
    threshold = get_broadcast_threshold(df.sparkSession)
    if measured_bytes <= threshold:
        return equi_join(df, broadcast(lookup), keys, how, nulls_match)
    key_types_match = df.select(*keys).dtypes == lookup.select(*keys).dtypes
    if how not in ("left_semi", "left_anti") or not key_types_match:
        return skew_join(df, lookup, keys, how, nulls_match)
    candidates, unmatched = split_by_bloom_filter(
        df, keys, lookup.select(key_hash(keys)), threshold
    )
    joined = skew_join(candidates, lookup, keys, how, nulls_match)
    return joined if how == "left_semi" else joined.unionByName(unmatched)


def anti_join_wide_rows(
    left: DataFrame, right: DataFrame, key: str, arrival: str
) -> DataFrame:
    """Anti join a wide ``left`` table that has few unmatched rows. Null keys never match.

    Only the keys are shuffled to find the unmatched ones. Their full rows are then read from the
    dates on which they arrived, according to the ``arrival`` column. The wide-row shuffle therefore
    scales with the new data, and an old key adds only its own arrival date.
    """
    left_keys = left.filter(isnotnull(key)).select(key, to_date(arrival).alias("_day"))
    right_keys = right.filter(isnotnull(key)).select(key, lit(True).alias("_held"))
    unmatched = materialize(
        left_keys.unionByName(right_keys, allowMissingColumns=True)
        .groupBy(key)
        .agg(collect_set("_day").alias("days"), count("_held").alias("matches"))
        .filter("matches = 0")
    )
    unmatched_keys = unmatched.select(key)
    # Collects only one row per day, regardless of the number of keys.
    by_day = unmatched.select(key, explode_outer("days").alias("_day")).groupBy("_day")
    bytes_by_day = dict(by_day.agg(estimate_size_bytes(unmatched_keys)).collect())
    candidates = left.filter(isnull(key) | is_in_days(arrival, {None, *bytes_by_day}))
    null_key_df = literal_table(left.sparkSession, [(None,)], unmatched_keys.schema)
    return lookup_join(
        candidates,
        unmatched_keys.union(null_key_df),
        [key],
        "left_semi",
        nulls_match=True,
        measured_bytes=sum(bytes_by_day.values()),
    )
