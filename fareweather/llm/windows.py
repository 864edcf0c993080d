"""Prefilter text windows for possible matches with a benchmark item before fingerprinting.

A window can reach a similarity threshold only if the shingles it shares with the benchmark make up
that fraction of both its own weight and the item's. False positives in the shingle lookup add
candidates but never drop a match, so a fixed-size bitmap can represent a benchmark of any size.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, shiftright, size
from xxhash import xxh64_intdigest

from fareweather.llm.tasks import (
    Batches,
    Columns,
    split_by_bytes,
    map_batches,
    filter_by_text,
)
from fareweather.sources.scratch import materialize, scratch_scope

# 32 MB; twenty million shingles set about one bit in fourteen.
SIEVE_BITS = 1 << 28
_WINDOW_BATCH_SIZE = 1 << 15
_WORD_PATTERN = re.compile(r"\w+")

type Shingle = tuple[str, ...]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums, with a leading zero."""
    return np.cumulative_sum(values, axis=0, include_initial=True)


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.casefold())


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for matching an item. At similarity 0.8, the mean Hamming distance is about ten."""

    shingle_words: int = 5
    radius: int = 14
    min_similarity: float = 0.8

    def shingles(self, text: str) -> Iterator[Shingle]:
        """Return the word shingles of ``text``, ignoring case, punctuation and whitespace."""
        words = _tokenize(text)
        return zip(
            *(islice(words, offset, None) for offset in range(self.shingle_words))
        )


@dataclass(frozen=True)
class ItemSizes:
    """The distinct item sizes in shingles, ascending, and the minimum item weight for each."""

    sizes: np.ndarray
    lightest: np.ndarray

    def windows(
        self, cum_matched: np.ndarray, cum_weight: np.ndarray, min_similarity: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (size, start, end) for the windows that could reach ``min_similarity``.

        ``cum_weight`` holds the prefix sums of a text's shingle weights, and ``cum_matched`` the
        same for only the shingles that occur in an item.
        """
        if not len(self.sizes):
            return
        count = len(cum_matched) - 1
        threshold = min_similarity - 1e-9
        upper_bound = (
            cum_matched[np.minimum(np.arange(count) + self.sizes[-1], count)]
            - cum_matched[:-1]
        )
        candidates = np.flatnonzero(upper_bound >= threshold * self.lightest.min())
        if not len(candidates):
            return
        batch_ids = candidates // max(_WINDOW_BATCH_SIZE // len(self.sizes), 1)
        for starts in np.split(candidates, np.flatnonzero(np.diff(batch_ids)) + 1):
            full_end = starts + self.sizes[:, None]
            end = np.minimum(full_end, count)
            min_weight = threshold * np.maximum(
                cum_weight[end] - cum_weight[starts], self.lightest[:, None]
            )
            is_valid = (full_end <= count) | (starts == 0)
            size_idx, start_idx = np.nonzero(
                is_valid & (cum_matched[end] - cum_matched[starts] >= min_weight)
            )
            if len(start_idx):
                yield self.sizes[size_idx], starts[start_idx], end[size_idx, start_idx]


def _hash_shingles(text: str, width: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's bitmap position and its weight (the total length of its words)."""
    words = _tokenize(text)
    count = max(len(words) - width + 1, 0)
    word_hashes = np.fromiter(
        map(xxh64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    cum_length = prefix_sums(np.fromiter(map(len, words), np.int64, len(words)))
    shingle_hashes = sum(word_hashes[i : i + count] * (2 * i + 1) for i in range(width))
    return (shingle_hashes % bits).view(np.int64), cum_length[width:] - cum_length[
        :count
    ]


@dataclass(frozen=True)
class _ShingleFilter:
    """A single-hash Bloom filter of the benchmark's shingles, together with its item sizes."""

    bitmap: np.ndarray
    bits: int
    items: ItemSizes
    likeness: SimilarityConfig

    def catches(self, text: str) -> bool:
        positions, weights = _hash_shingles(
            text, self.likeness.shingle_words, self.bits
        )
        is_set = self.bitmap[positions >> 6] >> (positions & 63) & 1
        cum_matched = prefix_sums(weights * is_set)
        cum_weight = prefix_sums(weights)
        return any(
            self.items.windows(cum_matched, cum_weight, self.likeness.min_similarity)
        )


def _summarize_items(batches: Batches, width: int, bits: int) -> Iterator[Columns]:
    for batch in split_by_bytes(batches, "text"):
        hashed = [
            _hash_shingles(text, width, bits) for text in batch["text"].to_pylist()
        ]
        yield [positions for positions, _ in hashed], [
            weights.sum() for _, weights in hashed
        ]


@scratch_scope()
def _build_shingle_filter(
    items: DataFrame, likeness: SimilarityConfig, bits: int
) -> _ShingleFilter:
    summarize = partial(_summarize_items, width=likeness.shingle_words, bits=bits)
    summaries = map_batches(
        items.select("text"), summarize, "places array<bigint>, weight bigint"
    )
    summaries = materialize(summaries.filter(size("places") > 0))
    # Collect only one row per 64-bit word and one per item length, regardless of the item count.
    bitmap_words = (
        summaries.select(explode("places").alias("place"))
        .groupBy(shiftright("place", 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(place & 63)))").alias("held"))
        .toArrow()
    )
    by_size = summaries.groupBy(size("places").cast("bigint").alias("size")).min(
        "weight"
    )
    sizes = ItemSizes(
        *(column.to_numpy() for column in by_size.toArrow().sort_by("size"))
    )
    bitmap = np.zeros(bits // 64 + 1, np.int64)
    bitmap[bitmap_words["cell"].to_numpy()] = bitmap_words["held"].to_numpy()
    return _ShingleFilter(bitmap, bits, sizes, likeness)


class PrefilterResult(NamedTuple):
    """The candidate rows (materialized) and the remaining rows (evaluated lazily)."""

    suspects: DataFrame
    cleared: DataFrame


def prefilter_documents(
    docs: DataFrame,
    items: DataFrame,
    likeness: SimilarityConfig,
    bits: int = SIEVE_BITS,
) -> PrefilterResult:
    """Split ``docs`` by whether their ``text`` could contain one of the ``items``.

    Item texts must not be null. Too few ``bits`` add false positives but never false negatives.
    """
    shingle_filter = docs.sparkSession.sparkContext.broadcast(
        _build_shingle_filter(items, likeness, bits)
    )
    return PrefilterResult(
        materialize(
            filter_by_text(docs, lambda text: shingle_filter.value.catches(text))
        ),
        filter_by_text(docs, lambda text: not shingle_filter.value.catches(text)),
    )
