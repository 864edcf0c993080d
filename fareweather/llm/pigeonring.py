"""Link 64-bit fingerprints within a given Hamming distance, using the pigeonring principle.

The bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is
a starting segment from which every chain of l consecutive segments differs in at most l * d / m
bits (Qin and Xiao, PVLDB 2018). With m = 2d + 1, the first two segments of that chain must be
equal, so they form the bucket key. Longer chains prune the candidate pairs in each bucket, and the
remaining pairs are verified against the full Hamming distance.

Oversized buckets are split before searching. Their fingerprints already agree on some bits, so the
remaining bits form a new ring that subdivides the bucket without losing any matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, count, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from fareweather.llm.components import label_components
from fareweather.llm.tasks import Batches, Columns, map_batches, rebatch_by_key
from fareweather.operators.joins import lookup_join
from fareweather.sources.literals import literal_table
from fareweather.sources.scratch import materialize

MAX_BUCKET_SIZE = 512
ALL_BITS = -1


def build_chain_masks(ring: int, max_distance: int) -> list[list[int]]:
    """Return, per starting segment, masks of the longest chains allowing 0, 1, ... differing bits.

    ``ring`` is the mask of the bits to segment. All masks are signed, to match Spark's integers.
    """
    n_segments = 2 * max_distance + 1
    bits = [bit for bit in (np.int64(1) << np.arange(64)).tolist() if ring & bit]
    bounds = (len(bits) * i // n_segments for i in range(n_segments + 1))
    segments = [sum(bits[low:high]) for low, high in pairwise(bounds)]
    chain_masks = []
    for start in range(n_segments):
        masks = accumulate(segments[start:] + segments[:start])
        mask_by_threshold = {
            length * max_distance // n_segments: mask
            for length, mask in enumerate(masks, 1)
        }
        chain_masks.append(list(mask_by_threshold.values()))
    return chain_masks


def _assign_buckets(
    fingerprints: DataFrame, rings: list[int], max_distance: int
) -> DataFrame:
    """Assign each ``(fingerprint, ring)`` one bucket per chain; ``rest`` masks the unused bits."""
    # Safe to broadcast: the rings and chains depend only on the distance, not on the row count.
    chain_lookup = literal_table(
        fingerprints.sparkSession,
        [
            (ring, chain, ring & ~chain[0])
            for ring in rings
            for chain in build_chain_masks(ring, max_distance)
        ],
        "ring bigint, chain array<bigint>, rest bigint",
    )
    key_bits = col("fingerprint").bitwiseAND(bitwise_not("rest"))
    return fingerprints.join(broadcast(chain_lookup), "ring").select(
        xxhash64("chain", key_bits).alias("bucket"), "rest", "chain", "fingerprint"
    )


def _iter_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Yield buckets of bounded size, as one DataFrame per level of splitting.

    Every pair within ``max_distance`` shares at least one bucket.
    """
    pending = fingerprints.select(
        "fingerprint", lit(ALL_BITS).cast("bigint").alias("ring")
    )
    rings = [ALL_BITS]
    while True:
        entries = _assign_buckets(materialize(pending.distinct()), rings, max_distance)
        bucket_sizes = entries.groupBy("bucket", "rest").count()
        # With fewer unused bits than segments, a bucket holds at most 4 ** max_distance values.
        splittable = bit_count("rest") > 2 * max_distance
        oversized = materialize(
            bucket_sizes.filter((col("count") > max_bucket_size) & splittable)
        )
        rings = [row.rest for row in oversized.select("rest").distinct().collect()]
        if not rings:
            yield entries
            return
        flagged = lookup_join(entries, oversized, ["bucket", "rest"], "left")
        yield flagged.filter(isnull("count")).drop("count")
        pending = flagged.filter(isnotnull("count")).selectExpr(
            "fingerprint", "rest AS ring"
        )


def _search_buckets(batches: Batches, max_distance: int) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "bucket"):
        bucket = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        masks = (
            batch["chain"].flatten().to_numpy().view(np.uint64).reshape(len(bits), -1)
        )
        rows = np.arange(len(bits))
        left_indices = []
        right_indices = []
        for offset in count(1):
            rows = rows[rows + offset < len(bits)]
            left = rows = rows[bucket[rows] == bucket[rows + offset]]
            for threshold in range(1, max_distance):
                chain_diff = (bits[left] ^ bits[left + offset]) & masks[left, threshold]
                left = left[np.bitwise_count(chain_diff) <= threshold]
            left = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            left_indices.append(left)
            right_indices.append(left + offset)
            if not len(rows):
                break
        roots = fingerprints[
            label_components(
                len(bits), np.concatenate(left_indices), np.concatenate(right_indices)
            )
        ]
        yield fingerprints[fingerprints != roots], roots[fingerprints != roots]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``(node, other)`` edges that connect near-duplicate ``fingerprint`` values.

    The connected components are the same as for all pairs within ``max_distance``. Each bucket
    emits a spanning forest, so the edge count scales with the number of values rather than pairs.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31")
    entries = reduce(
        DataFrame.unionByName,
        _iter_bounded_buckets(fingerprints, max_distance, max_bucket_size),
    )
    sorted_entries = (
        entries.drop("rest").repartition("bucket").sortWithinPartitions("bucket")
    )
    search = partial(_search_buckets, max_distance=max_distance)
    return map_batches(sorted_entries, search, "node bigint, other bigint")
