"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, to_json
from xxhash import xxh64_intdigest

from fareweather.llm.components import connected_components
from fareweather.llm.corpus import ROW_KEY, text_hash, select_texts
from fareweather.llm.pigeonring import MAX_BUCKET_SIZE, link_fingerprints
from fareweather.llm.tasks import Batches, Columns, map_batches
from fareweather.operators.joins import lookup_join
from fareweather.sources.scratch import keeps_only_result, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only recognize ASCII letters and whitespace.
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = [
            _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield batch["doc_id"], batch["text_hash"], fingerprints


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's key and SimHash ``fingerprint``, a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, duplicates included. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    texts_df = select_texts(docs, text_hash()).withColumn(
        "text", col("text").cast("binary")
    )
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return map_batches(
        texts_df, fingerprint_fn, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


@keeps_only_result
def _assign_groups(
    prints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Add a ``group`` column that identifies each fingerprint's connected component."""
    prints = materialize(prints)
    components_df = connected_components(
        link_fingerprints(prints, max_distance, bucket_limit)
    )
    return prints.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    ).select(*prints.columns, coalesce("component", "fingerprint").alias("group"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id`` and ``is_first``.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and ``is_first`` flags
    the row with that id. Only distinct fingerprints are searched, so any number of exact duplicates
    costs a single row.

    Null and empty texts have fingerprint 0 and are matched as usual; long texts are not truncated.
    Null ids sort last, so ``component_id`` is null only if every id in the group is null. Rows that
    share an id are matched independently. Ties for ``is_first`` are broken by the lowest text hash,
    so only rows with the same id and text share the flag. Other columns are ignored, and empty
    input produces empty output.
    """
    members_df = _assign_groups(
        compute_fingerprints(docs, shingle_words), max_distance, bucket_limit
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *ROW_KEY)
    group_stats_df = members_df.groupBy("group").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    # With both sides materialized, the join reads directly from shuffles, so AQE can split skewed groups.
    first_keys_df = materialize(group_stats_df.filter("size > 1").drop("size"))
    first_key = coalesce("first", sort_key)
    return members_df.join(first_keys_df, "group", "left").select(
        *ROW_KEY,
        "fingerprint",
        first_key["doc_id"].alias("component_id"),
        (first_key == sort_key).alias("is_first"),
    )


@keeps_only_result
def _find_duplicate_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the keys with rows to drop: all but one row if ``is_first``, otherwise all rows."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return (
        groups_df.groupBy(*ROW_KEY, "is_first")
        .count()
        .filter("count > 1 OR NOT is_first")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each group from ``find_near_duplicate_groups``, unchanged.

    Ties between rows with the same id and text are broken deterministically by the other columns.
    """
    duplicate_keys_df = _find_duplicate_keys(docs, shingle_words, max_distance)
    keyed_df = docs.select("doc_id", text_hash(), struct("*").alias("doc"))
    unique_df = lookup_join(
        keyed_df,
        duplicate_keys_df.select(ROW_KEY),
        ROW_KEY,
        "left_anti",
        nulls_match=True,
    )
    tied_keys_df = duplicate_keys_df.filter("is_first").select(ROW_KEY)
    tied_df = lookup_join(
        keyed_df, tied_keys_df, ROW_KEY, "left_semi", nulls_match=True
    )
    row_number = F.row_number().over(
        Window.partitionBy(ROW_KEY).orderBy(to_json("doc"))
    )
    deduplicated_df = tied_df.withColumn("copy", row_number).filter("copy = 1")
    return unique_df.select("doc.*").union(deduplicated_df.select("doc.*"))
