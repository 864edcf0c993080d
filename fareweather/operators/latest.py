"""Deduplication to the greatest row per key by ordering columns (null lowest, NaN highest)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, when

from fareweather.operators.skew import find_hot_keys


def _rank(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return row_number().over(Window.partitionBy(*keys).orderBy(*map(desc, order_by)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, treating all null keys as one key.

    Spark applies the one-row limit both before and after the shuffle, so a hot key shuffles
    at most one row per task.
    """
    return (
        df.withColumn("_rank", _rank(keys, order_by)).filter("_rank = 1").drop("_rank")
    )


def get_superseded_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], latest_too_if: Column
) -> DataFrame:
    """Return the rows that ``latest_per_key`` drops, plus latest rows matching ``latest_too_if``.

    The added ``is_latest`` column distinguishes them. Because superseded rows are needed, hot keys
    cannot be reduced before the shuffle. They are ranked in two stages instead: first within each
    salt, then across the top rows of all salts.
    """
    is_latest = col("is_latest")
    output_filter = ~is_latest | latest_too_if
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumn("is_latest", _rank(keys, order_by) == 1).filter(
            output_filter
        )

    salted_keys = [*keys, "_salt"]
    salt = col("_salt")
    ranked = hot_keys.salted(df).withColumn(
        "is_latest", _rank(salted_keys, order_by) == 1
    )
    return (
        ranked.filter(output_filter | (salt > 0))
        .withColumn("_salt", when(is_latest, 0).otherwise(salt))
        .withColumn(
            "is_latest", is_latest & (_rank(salted_keys, ["is_latest", *order_by]) == 1)
        )
        .filter(output_filter)
        .drop("_salt")
    )
