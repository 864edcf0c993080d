"""Bloom filter prefiltering to avoid shuffling wide rows when few keys match."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, xxhash64

from fareweather.sources.scratch import materialize

# Conservative estimate of the broadcast size of one filter word.
_BYTES_PER_WORD = 64
# Each key sets three bits in its word, each indexed by six of the hash's high-order bits.
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (46, 52, 58)
)


class BloomFilterSplit(NamedTuple):
    """Possible matches (``suspects``) and definite non-matches (``cleared``) of a Bloom filter."""

    suspects: DataFrame
    cleared: DataFrame


def key_hash(keys: Sequence[str]) -> Column:
    """Return the key hash used by ``split_by_bloom_filter``. It depends on the column types."""
    return xxhash64(*keys).alias("_hash")


def split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame, max_bytes: int
) -> BloomFilterSplit:
    """Split ``df``, without shuffling it, by whether each row's ``key_hash`` may be in ``hashes``.

    The broadcast Bloom filter stays within ``max_bytes`` regardless of the number of hashes.
    Saturation only raises the false positive rate, and rows with the same key stay together.
    """
    word_count = max_bytes // _BYTES_PER_WORD
    if word_count < 1:
        return BloomFilterSplit(df, df.limit(0))
    bloom_cols = {"_word": pmod("_hash", lit(word_count)), "_mask": expr(_MASK)}
    bloom_filter = (
        hashes.withColumns(bloom_cols)
        .groupBy("_word")
        .agg(bit_or("_mask").alias("_bits"))
    )
    hashed = df.select("*", key_hash(keys)).withColumns(bloom_cols)
    probed = hashed.join(broadcast(materialize(bloom_filter)), "_word", "left")
    might_match = expr("(_bits & _mask) <=> _mask")
    return BloomFilterSplit(
        *(
            probed.filter(condition).select(df.columns)
            for condition in (might_match, ~might_match)
        )
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], max_bytes: int
) -> BloomFilterSplit:
    """Split possible duplicates from rows with unique keys, shuffling only hashes.

    Null is treated as a regular key value.
    """
    return split_by_bloom_filter(
        df, keys, df.groupBy(key_hash(keys)).count().filter("count > 1"), max_bytes
    )
