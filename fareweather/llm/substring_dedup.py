"""Remove substrings that appear in an earlier document, using a partitioned suffix array.

Suffixes can match on a full window only if they share an anchor, so they are partitioned by anchor
(see ``anchors``). Each task sorts the suffixes of an anchor (see ``suffix_sort``). Adjacent suffixes
whose common prefix covers the window form a run, and that window is removed from every document in
the run except the earliest.

To bound the data per key, exact duplicate segments are resolved before the shuffle, and the windows
of a hot anchor are partitioned individually.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod, struct

from fareweather.llm.anchors import LONGEST_WINDOW, SLOTS, Cutter
from fareweather.llm.corpus import text_hash, select_texts
from fareweather.llm.suffix_sort import sort_suffixes
from fareweather.llm.tasks import (
    Batches,
    Columns,
    to_binary_array,
    split_by_bytes,
    to_byte_buffer,
    expand_counts,
    coalesce_batches,
    map_batches,
    run_starts,
)
from fareweather.operators.skew import get_hot_key_threshold
from fareweather.session import temporary_settings
from fareweather.sources.scratch import keeps_only_result, materialize, scratch_scope

MIN_LENGTH = 50
NUM_PASSES = 3

_ROWS_BEFORE_SHUFFLE = 200_000
_ROWS_PER_SORT = 30_000
# Expected occurrences of a hot key in the sample, and the minimum needed to rule out sampling noise.
_SIGHTINGS, _FEWEST_SIGHTINGS = 400, 15
_MAX_ID = np.iinfo(np.int64).max
# Delete each pass's shuffle files when it finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_DOCUMENT_KEY = ["rank", "text_hash"]
# A segment and its start offsets in one document. Null bytes mark a known duplicate.
_SEGMENT_SCHEMA = (
    "key bigint, bytes binary, anchor int, size int, rank bigint, text_hash bigint, "
    "starts array<int>"
)
_SPAN_SCHEMA = "rank bigint, text_hash bigint, start int, end int"


def _merge_spans(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per group. Ids must be small non-negative integers."""
    group_offsets = group_ids.astype(np.int64) << 32
    start = np.sort(group_offsets + start)
    end = np.sort(group_offsets + end)
    is_gap = np.ones(len(start) + 1, bool)
    is_gap[1:-1] = start[1:] > end[:-1]
    start, end = start[is_gap[:-1]], end[is_gap[1:]]
    return start >> 32, start.astype(np.int32), end.astype(np.int32)


def _has_lower_rank_in_group(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group contains a lower rank. Group ids start at 0."""
    min_ranks = np.full(group_ids.max(initial=0) + 1, _MAX_ID)
    np.minimum.at(min_ranks, group_ids, ranks)
    return ranks > min_ranks[group_ids]


def _encode_content_ids(segments: pa.RecordBatch) -> np.ndarray:
    return pc.dictionary_encode(
        segments["bytes"], null_encoding="encode"
    ).indices.to_numpy()


def _split_into_segments(batches: Batches, cutter: Cutter) -> Iterator[Columns]:
    """Split texts into segments. For duplicates, keep the bytes only for the earliest document."""
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in _DOCUMENT_KEY])
        if len(distinct_idx := np.unique(keys, axis=0, return_index=True)[1]) < len(
            keys
        ):
            batch = batch.take(distinct_idx)
        doc_keys = batch.select(_DOCUMENT_KEY)
        ranks, hashes = (column.to_numpy() for column in doc_keys)
        segment_batches = map(pa.record_batch, cutter.stretches(batch["text"]))
        for segments in coalesce_batches(segment_batches, _ROWS_BEFORE_SHUFFLE):
            row_idx, start, size = (
                segments[name].to_numpy() for name in ("row", "start", "size")
            )
            content_ids = _encode_content_ids(segments)
            is_duplicate = _has_lower_rank_in_group(content_ids, ranks[row_idx])

            retained_idx = np.flatnonzero(~is_duplicate)
            retained_idx = retained_idx[
                np.argsort(content_ids[retained_idx], kind="stable")
            ]
            group_starts = run_starts(content_ids[retained_idx], row_idx[retained_idx])
            yield (
                *segments.select(["key", "bytes", "anchor", "size"]).take(
                    retained_idx[group_starts]
                ),
                *doc_keys.take(row_idx[retained_idx[group_starts]]),
                pa.ListArray.from_arrays(
                    np.append(group_starts, len(retained_idx)), start[retained_idx]
                ),
            )

            row_idx, start, end = _merge_spans(
                row_idx[is_duplicate], start[is_duplicate], (start + size)[is_duplicate]
            )
            yield (
                ranks[row_idx] ^ hashes[row_idx] ^ start,
                pa.nulls(len(row_idx), pa.binary()),
                np.zeros_like(start),
                end - start,
                *doc_keys.take(row_idx),
                pa.ListArray.from_arrays(np.arange(len(row_idx) + 1), start),
            )


def _to_document_spans(
    segments: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> Columns:
    """Convert segment-relative spans to document spans, one per occurrence of the segment."""
    segment_starts = segments["starts"].take(row_idx)
    span_idx = segment_starts.value_parent_indices().to_numpy()
    offset = segment_starts.flatten().to_numpy()
    return (
        *segments.select(_DOCUMENT_KEY).take(row_idx[span_idx]),
        offset + start[span_idx],
        offset + end[span_idx],
    )


def _find_repeated_windows(segments: pa.RecordBatch, length: int) -> Columns:
    """Find duplicate spans by sorting suffixes per key. Requires all segments of each key."""
    key_ids = np.unique(segments["key"].to_numpy(), return_inverse=True)[1]
    is_candidate = np.isin(
        key_ids, key_ids[_has_lower_rank_in_group(key_ids, segments["rank"].to_numpy())]
    )
    if not is_candidate.any():
        return ()
    segments = segments.filter(is_candidate)
    key_ids = key_ids[is_candidate]
    data, offsets = to_byte_buffer(segments["bytes"])
    row_idx, starts = expand_counts(np.diff(offsets) - length + 1)
    anchor_offsets = segments["anchor"].to_numpy()[row_idx] - starts
    order, lcp = sort_suffixes(
        data,
        offsets[row_idx] + starts,
        key_ids[row_idx] * length + anchor_offsets,
        length,
    )
    dup_idx = order[
        _has_lower_rank_in_group(
            np.cumsum(lcp < length), segments["rank"].to_numpy()[row_idx[order]]
        )
    ]
    return _to_document_spans(
        segments,
        *_merge_spans(row_idx[dup_idx], starts[dup_idx], starts[dup_idx] + length),
    )


def _compare_segments(batches: Batches, length: int) -> Iterator[Columns]:
    """Yield duplicate spans from segments sorted by key.

    Exact duplicates are emitted immediately so that they do not accumulate in memory.
    """
    pending_batches: list[pa.RecordBatch] = []
    for batch in coalesce_batches(batches, _ROWS_PER_SORT):
        segments = pa.concat_batches([*pending_batches, batch])
        is_duplicate = _has_lower_rank_in_group(
            _encode_content_ids(segments), segments["rank"].to_numpy()
        )
        is_duplicate |= segments["bytes"].is_null().to_numpy(zero_copy_only=False)
        sizes = segments["size"].to_numpy()[is_duplicate]
        yield _to_document_spans(
            segments, np.flatnonzero(is_duplicate), np.zeros_like(sizes), sizes
        )
        is_last_key = segments["key"].to_numpy() == segments["key"][-1].as_py()
        yield _find_repeated_windows(
            segments.filter(~is_duplicate & ~is_last_key), length
        )
        pending_batches = [segments.filter(~is_duplicate & is_last_key)]
    for pending_batch in pending_batches:
        yield _find_repeated_windows(pending_batch, length)


@scratch_scope()
def _find_hot_slots(rows: DataFrame, length: int, passes: int) -> np.ndarray:
    """Return the slots of anchors that are hot keys or would alone double a task's workload.

    Detection uses a sample, which affects only partitioning and never the results.
    """
    hot_key_threshold = get_hot_key_threshold(rows.sparkSession)
    expected_count = min(_SIGHTINGS, hot_key_threshold)
    split_fn = partial(
        _split_into_segments, cutter=Cutter(length, np.empty(0, np.int64))
    )
    sample_df = map_batches(
        rows.sample(expected_count / hot_key_threshold, seed=0),
        split_fn,
        _SEGMENT_SCHEMA,
    ).dropna()
    slot_counts_df = materialize(
        sample_df.groupBy(pmod("key", SLOTS).alias("slot")).count()
    )
    num_tasks = passes * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_task = (slot_counts_df.agg(F.sum("count")).first()[0] or 0) / num_tasks
    hot_slots_df = slot_counts_df.filter(
        col("count") >= min(max(rows_per_task, _FEWEST_SIGHTINGS), expected_count)
    )
    return np.sort(hot_slots_df.select("slot").toArrow()["slot"].to_numpy())


@keeps_only_result
def _find_repeated_spans(rows: DataFrame, length: int, passes: int) -> DataFrame:
    """Return the ``spans`` to remove from each affected document. Spans may still overlap."""
    hot_slots = _find_hot_slots(rows, length, passes)
    span_dfs = []
    for pass_idx in range(passes):
        split_fn = partial(
            _split_into_segments, cutter=Cutter(length, hot_slots, passes, pass_idx)
        )
        segments_df = (
            map_batches(rows, split_fn, _SEGMENT_SCHEMA)
            .repartition("key")
            .sortWithinPartitions("key")
        )
        with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            span_dfs.append(
                materialize(
                    map_batches(
                        segments_df,
                        partial(_compare_segments, length=length),
                        _SPAN_SCHEMA,
                    )
                )
            )
    spans = collect_set(struct("start", "end")).alias("spans")
    return reduce(DataFrame.union, span_dfs).groupBy(_DOCUMENT_KEY).agg(spans)


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in split_by_bytes(batches, "text"):
        data, offsets = to_byte_buffer(batch["text"])
        start, end = (field.to_numpy() for field in batch["spans"].flatten().flatten())
        row_idx = expand_counts(batch["spans"].value_lengths().fill_null(0).to_numpy())[
            0
        ]
        row_idx, start, end = _merge_spans(row_idx, start, end)
        boundaries = np.column_stack(
            [offsets[row_idx] + start, offsets[row_idx] + end]
        ).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]

        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        cumulative_removed = np.cumulative_sum(end - start, include_initial=True)[
            span_offsets
        ]
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield (
            batch["doc_id"],
            np.diff(offsets),
            pa.ListArray.from_arrays(span_offsets, spans),
            to_binary_array(retained_bytes, offsets - cumulative_removed),
        )


def remove_duplicate_substrings(
    docs: DataFrame, length: int = MIN_LENGTH, passes: int = NUM_PASSES
) -> DataFrame:
    """Remove every ``length``-byte window that also occurs in a document with a lower id.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Matching uses
    the original input, not the text left after removals. For each row, returns ``doc_id``,
    ``n_bytes``, ``removed`` (the merged spans as ``(start, end)``) and ``kept`` (the remaining
    bytes, which may end partway through a character).

    Anchors are processed in multiple ``passes``. Each pass rereads the texts and shuffles only its
    subset of anchors, so more passes use less disk space.

    Null and empty texts have no bytes, and long texts are not truncated. Null ids sort last. Rows
    that share an id are not deduplicated against each other, and each gets the result for its own
    text. Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= length <= LONGEST_WINDOW or passes < 1:
        raise ValueError(
            f"length must lie between 1 and {LONGEST_WINDOW}, and passes be positive"
        )
    rank = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("rank")
    texts_df = select_texts(docs, rank, text_hash())
    spans_df = _find_repeated_spans(texts_df.drop("doc_id"), length, passes)
    return map_batches(
        texts_df.join(spans_df, _DOCUMENT_KEY, "left").select(
            "doc_id", "text", "spans"
        ),
        _remove_spans,
        "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary",
    )
