"""Lookup table that maps company name variants to a canonical name."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    pandas_udf,
    struct,
    when,
)

from fareweather.operators.joins import lookup_join
from fareweather.sources.scratch import materialize

# Unicode whitespace. Excludes four separators that Python counts as whitespace but Unicode doesn't.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def _normalize_name(name: Column) -> Column:
    """Apply NFKC, lowercase, and collapse and trim whitespace. Null becomes an empty string."""

    # Spark has no built-in Unicode normalization.
    @pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        lowercased = {
            raw: unicodedata.normalize("NFKC", raw).lower() for raw in set(names)
        }
        normalized = {
            raw: _WHITE_SPACE.sub(" ", text).strip(" ")
            for raw, text in lowercased.items()
        }
        return names.map(normalized.get)

    return normalize(coalesce(name, lit("")))


def company_names(trips: DataFrame) -> DataFrame:
    """Return each name variant with its trip count and its group's canonical name and totals.

    Variants are grouped if they differ only in Unicode form, case or whitespace. The one with the
    most trips becomes ``standard_name``, with ties broken by ascending name. Null and blank names
    have a null ``standard_name``.
    """
    trip_counts = trips.groupBy("company", "taxi_id").count()
    trip_counts = materialize(
        trip_counts.withColumn("plain", _normalize_name(col("company")))
    )
    variants = trip_counts.groupBy("plain", "company").agg(
        F.sum("count").alias("trip_count")
    )
    most_frequent_name = F.min(struct(-col("trip_count"), "company"))["company"]
    canonical_names = variants.groupBy("plain").agg(
        when(col("plain") != "", most_frequent_name).alias("standard_name"),
        count("*").alias("group_spellings"),
        F.sum("trip_count").alias("group_trips"),
    )
    taxi_counts = trip_counts.groupBy("plain").agg(
        count_distinct("taxi_id").alias("group_taxis")
    )
    groups = materialize(canonical_names.join(taxi_counts, "plain"))
    return lookup_join(variants, groups, ["plain"], "inner").drop("plain")
