"""Detect exact and near-duplicate occurrences of benchmark items in documents.

An item-sized window slides over each document one word at a time and is fingerprinted with SimHash.
Multi-index hashing over blocks of the item fingerprints finds all items within a Hamming radius: at
least one block of a match must differ by at most ``radius // number of blocks`` bits (Norouzi,
Punjani and Fleet, CVPR 2012). Candidates are verified with the exact weighted Jaccard similarity of
their shingles.

Shingles are weighted by the total length of their words, so common short-word phrases count less.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_digest

from fareweather.llm.corpus import ROW_KEY, text_hash, select_texts, normalized_text
from fareweather.llm.tasks import (
    Batches,
    Columns,
    split_by_bytes,
    expand_counts,
    map_batches,
    filter_by_text,
)
from fareweather.llm.windows import (
    ItemSizes,
    SimilarityConfig,
    Shingle,
    prefix_sums,
    prefilter_documents,
)
from fareweather.operators.joins import lookup_join
from fareweather.sources.scratch import keeps_only_result, materialize

SHARD_BYTES = 4 << 20
# Estimated index overhead per item, added to its text size when sizing shards.
_BYTES_PER_ITEM = 512
_BLOCK_BOUNDARIES = (0, 13, 26, 39, 52, 64)

_MATCH_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, start bigint, distance int, similarity double"


def _shingle_weight(shingle: Shingle) -> int:
    return sum(map(len, shingle))


def _shingle_weights(shingles: Sequence[Shingle]) -> np.ndarray:
    return np.fromiter(map(_shingle_weight, shingles), np.int64, len(shingles))


def compute_window_fingerprints(
    shingles: Sequence[Shingle], start: np.ndarray, end: np.ndarray
):
    """Compute the weighted SimHash of each ``shingles[start:end]`` from per-bit prefix sums."""
    digests = b"".join(xxh64_digest(" ".join(shingle).encode()) for shingle in shingles)
    signs = (
        np.unpackbits(np.frombuffer(digests, np.uint8)).view(np.int8).reshape(-1, 64)
        * 2
        - 1
    )
    bit_sums = prefix_sums(signs * _shingle_weights(shingles)[:, None])
    return np.packbits(bit_sums[end] > bit_sums[start]).view(">u8").astype(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints of the same size class within a Hamming radius."""

    def __init__(self, sizes: np.ndarray, fingerprints: np.ndarray, radius: int):
        self._prints, self._radius = fingerprints, radius
        keys = []
        block_radius = radius // (len(_BLOCK_BOUNDARIES) - 1)
        for block_keys, (low, high) in zip(
            self._keys(sizes, fingerprints), pairwise(_BLOCK_BOUNDARIES), strict=True
        ):
            bits = [1 << bit for bit in range(high - low)]
            masks = [
                sum(subset)
                for n in range(block_radius + 1)
                for subset in combinations(bits, n)
            ]
            keys.append(block_keys[:, None] ^ np.array(masks))
        table = np.hstack(keys)
        order = np.argsort(table, axis=None)
        self._entries = table.ravel()[order]
        self._owners = (order // table.shape[1]).astype("i4")

    @staticmethod
    def _keys(sizes: np.ndarray, fingerprints: np.ndarray) -> Iterator[np.ndarray]:
        for low, high in pairwise(_BLOCK_BOUNDARIES):
            block = (fingerprints >> low).view(np.int64) & ((1 << high - low) - 1)
            yield sizes << 24 | low << 16 | block

    def near(
        self, sizes: np.ndarray, fingerprints: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return ``(query index, stored index, distance)`` for every pair within the radius."""
        matches: set[tuple[int, int, int]] = set()
        for keys in self._keys(sizes, fingerprints):
            starts = np.searchsorted(self._entries, keys)
            query_idx, offsets = expand_counts(
                np.searchsorted(self._entries, keys, "right") - starts
            )
            stored_idx = self._owners[starts[query_idx] + offsets]
            distance = np.bitwise_count(
                fingerprints[query_idx] ^ self._prints[stored_idx]
            )
            hits = np.column_stack([query_idx, stored_idx, distance])[
                distance <= self._radius
            ]
            matches.update(map(tuple, hits.tolist()))
        return sorted(matches)


class _BenchmarkShard:
    """A shard of benchmark items, indexed for matching against documents."""

    def __init__(
        self, rows: Sequence[tuple[int | None, str]], likeness: SimilarityConfig
    ):
        shingled = [(item_id, list(likeness.shingles(text))) for item_id, text in rows]
        items = [shingles for _, shingles in shingled if shingles]
        self.likeness = likeness
        self.ids = [item_id for item_id, shingles in shingled if shingles]
        self._counts = [Counter(shingles) for shingles in items]
        self._known = {
            shingle: _shingle_weight(shingle)
            for shingles in items
            for shingle in shingles
        }
        self._totals = np.array(
            [_shingle_weights(shingles).sum() for shingles in items], np.int64
        )
        sizes = np.array([len(shingles) for shingles in items], np.int64)
        fingerprints = [
            compute_window_fingerprints(shingles, [0], [len(shingles)])[0]
            for shingles in items
        ]
        self._index = HammingIndex(
            sizes, np.array(fingerprints, np.uint64), likeness.radius
        )
        distinct_sizes = np.unique(sizes)
        min_weights = [self._totals[sizes == size].min() for size in distinct_sizes]
        self._sizes = ItemSizes(distinct_sizes, np.array(min_weights))

    def find_in(self, text: str) -> list[tuple[int | None, int, int, float]]:
        """Return ``(item_id, start, distance, similarity)`` for each matched item's best window."""
        if self._known.keys().isdisjoint(self.likeness.shingles(text)):
            return []
        shingles = list(self.likeness.shingles(text))
        cum_overlap = prefix_sums(
            np.array([self._known.get(shingle, 0) for shingle in shingles])
        )
        cum_weight = prefix_sums(_shingle_weights(shingles))
        best_matches: dict[int, tuple[int, int, float]] = {}
        for sizes, starts, ends in self._sizes.windows(
            cum_overlap, cum_weight, self.likeness.min_similarity
        ):
            offset = starts.min()
            fingerprints = compute_window_fingerprints(
                shingles[offset : ends.max()], starts - offset, ends - offset
            )
            for window, item, distance in self._index.near(sizes, fingerprints):
                start, end = starts[window], ends[window]
                common = self._counts[item] & Counter(shingles[start:end])
                overlap = sum(
                    self._known[shingle] * count for shingle, count in common.items()
                )
                similarity = overlap / (
                    cum_weight[end] - cum_weight[start] + self._totals[item] - overlap
                )
                if similarity >= self.likeness.min_similarity and (
                    item not in best_matches or similarity > best_matches[item][2]
                ):
                    best_matches[item] = (start, distance, similarity)
        return [(self.ids[item], *match) for item, match in best_matches.items()]


def _search_shard(batches: Batches, shard: Broadcast) -> Iterator[Columns]:
    for batch in split_by_bytes(batches, "text"):
        matches = [
            (row["doc_id"], row["text_hash"], *match)
            for row in batch.to_pylist()
            for match in shard.value.find_in(row["text"])
        ]
        yield list(zip(*matches, strict=True))


def _deduplicate_items(benchmark: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Deduplicate items by text, keeping the lowest id, and return them with the shard count."""
    items = benchmark.select(col("item_id").cast("bigint"), normalized_text())
    items = (
        items.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .select("item_id", "text")
    )
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / shard_bytes)
    return materialize(items) if num_shards > 1 else items, num_shards


def _broadcast_shard(
    items: DataFrame, shard_id: int, num_shards: int, likeness: SimilarityConfig
) -> Broadcast:
    rows = items.filter(pmod(xxhash64("text"), num_shards) == shard_id).collect()
    return items.sparkSession.sparkContext.broadcast(_BenchmarkShard(rows, likeness))


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document row and benchmark item ``(item_id, text)`` it contains.

    The output has the row key, ``item_id``, and the ``start`` word offset, Hamming ``distance`` and
    ``similarity`` of the most similar window (the first on ties). A document shorter than an item
    is treated as one window. The benchmark is broadcast in shards of about ``shard_bytes``, so
    document text is never shuffled. Documents are scanned once: with multiple shards, only the
    prefiltered candidates are searched.

    Texts and items shorter than one shingle, including null and empty ones, never match; long ones
    are not truncated. Items are deduplicated by text, keeping the lowest id. Null and duplicate ids
    are passed through. Other columns are ignored. If either input is empty, so is the result.
    """
    items, num_shards = _deduplicate_items(benchmark, shard_bytes)
    candidates = select_texts(docs, text_hash())
    shard_matches = []
    if num_shards > 1:
        candidates = prefilter_documents(candidates, items, likeness).suspects
    for shard_id in range(num_shards):
        shard = _broadcast_shard(items, shard_id, num_shards, likeness)
        search = partial(_search_shard, shard=shard)
        shard_matches.append(
            materialize(map_batches(candidates, search, _MATCH_SCHEMA))
        )
        shard.destroy()
    return reduce(DataFrame.union, shard_matches)


@keeps_only_result
def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    best_match = F.min(struct(-col("similarity"), "item_id"))
    return (
        find_benchmark_matches(docs, benchmark, likeness)
        .distinct()
        .groupBy(ROW_KEY)
        .agg(
            F.count("*").alias("n_items"),
            best_match["item_id"].alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Flag whether each document row contains a benchmark item.

    Returns ``doc_id``, ``contaminated``, ``n_items``, and the best match's ``item_id`` and
    ``similarity``. Ties go to the lowest item id. Clean rows have a null item id and a similarity
    of 0. Edge cases follow ``find_benchmark_matches``, and each row is evaluated on its own text.
    """
    keys = docs.select(col("doc_id").cast("bigint"), text_hash())
    matches = _find_best_matches(docs, benchmark, likeness)
    return lookup_join(keys, matches, ROW_KEY, "left", nulls_match=True).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "item_id",
        zeroifnull("similarity").alias("similarity"),
    )


def _drop_shard_matches(docs: DataFrame, shard: Broadcast) -> DataFrame:
    return filter_by_text(docs, lambda text: not shard.value.find_in(text))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_benchmark_matches`` finds no match, unchanged.

    Rows are matched and filtered in the same task, so no document text is shuffled, regardless of
    how many rows are dropped.
    """
    items, num_shards = _deduplicate_items(benchmark, shard_bytes)
    if num_shards == 1:
        return _drop_shard_matches(
            docs, _broadcast_shard(items, 0, num_shards, likeness)
        )
    candidates, clean_docs = prefilter_documents(docs, items, likeness)
    for shard_id in range(num_shards):
        shard = _broadcast_shard(items, shard_id, num_shards, likeness)
        candidates = materialize(_drop_shard_matches(candidates, shard))
        shard.destroy()
    return clean_docs.union(candidates)
