"""Exact-size stratified sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number, shiftright, xxhash64, zeroifnull

from fareweather.functions.numeric import ceil_div
from fareweather.operators.joins import lookup_join
from fareweather.sources.scratch import materialize

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, stratum: str, key: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` rows from each stratum of size n and add ``sample_weight``.

    Rows with the lowest hashes of their unique ``key`` are selected, so the sample does not depend
    on row order. To avoid sorting whole strata, hashes are counted in 4,096 buckets, and only the
    buckets up to the cutoff are ranked, each independently. ``df`` is scanned twice.
    """
    row_hash = xxhash64(lit(seed), key, stratum)
    hashed = df.withColumns(
        {"_lot": row_hash, "_bucket": shiftright(row_hash, 64 - _BUCKET_BITS)}
    )

    stratum_window = Window.partitionBy(stratum)
    preceding_window = stratum_window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = ceil_div(stratum_size, one_in)
    buckets = (
        hashed.groupBy(stratum, "_bucket")
        .count()
        .select(
            stratum,
            "_bucket",
            (sample_size - zeroifnull(F.sum("count").over(preceding_window))).alias(
                "_places"
            ),
            (stratum_size / sample_size).alias("sample_weight"),
        )
        .filter("_places > 0")
    )

    bucket_keys = [stratum, "_bucket"]
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_lot", key)
    )
    return (
        lookup_join(
            hashed, materialize(buckets), bucket_keys, "inner", nulls_match=True
        )
        .withColumn("_place", rank_in_bucket)
        .filter("_place <= _places")
        .select(*df.columns, "sample_weight")
    )
