"""Upserts and diffs between two versions of a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return ``target`` upserted with ``updates``, which must be unique on ``key``.

    An update overwrites all columns of every matching row, even with nulls. New keys are
    inserted. Nothing is deleted, so duplicate keys in ``target`` are preserved.
    """
    columns = ", ".join(target.columns)
    existing = target.selectExpr(key, f"struct({columns}) AS stored")
    incoming = updates.selectExpr(key, f"struct({columns}) AS incoming")
    merged = existing.join(incoming, key, "full")
    return merged.select(coalesce("incoming", "stored").alias("row")).select("row.*")


def count_row_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row with its count in each table, as ``left_rows`` and ``right_rows``.

    Null equals null and NaN equals NaN. Counts are partially aggregated before the shuffle.
    """
    combined = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    return combined.groupBy(*left.columns).agg(
        count_if("_left").alias("left_rows"),
        count_if(~col("_left")).alias("right_rows"),
    )


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two tables."""
    counts = count_row_occurrences(left, right)
    return counts.filter("left_rows != right_rows").drop("left_rows", "right_rows")
