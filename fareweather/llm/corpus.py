"""Corpus table helpers and the conventions shared by all text operators.

Unless an operator documents otherwise:

- It reads only its documented columns, so extra input columns never collide with its own.
- Null text is treated as empty, and malformed UTF-8 as U+FFFD. Text is never truncated.
- ``doc_id`` may be null or duplicated. Such rows are distinguished by their text, and rows with the
  same id and text each get one copy of the same result.
- Empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Join key that matches a result to its input row, even when ids are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def normalized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and malformed UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def text_hash() -> Column:
    return xxhash64(coalesce("text", lit(""))).alias("text_hash")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, the normalised text and any extra columns."""
    return docs.select(col("doc_id").cast("bigint"), normalized_text(), *extra_cols)
