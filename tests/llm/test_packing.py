"""Test that packing preserves all tokens, leaves no gaps and keeps the source mix per window."""

import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from fareweather.llm.packing import (
    RoundRobinSchedule,
    assemble_sequences,
    pack_documents,
)
from fareweather.llm.queries import packed_pieces
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    counted,
    make_documents,
    generate_text,
    token_ids,
)

SOURCES = ["web", "web", "web", "books", "code", None]
ROWS = [(n, generate_text(n, 5 + n % 60), SOURCES[n % 6]) for n in range(180)]


def _count_tokens_by_window(pieces) -> list[Counter]:
    """Return each window's token counts by source, asserting that its pieces are contiguous."""
    windows = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == windows[piece.sequence_id].total() and piece.length > 0
        windows[piece.sequence_id][piece.source] += piece.length
    assert sorted(windows) == list(range(len(windows)))
    return [windows[sequence_id] for sequence_id in range(len(windows))]


def test_packs_each_token_once_and_fills_all_but_last_window(spark, folder_of, rows):
    rows = [*rows, *EDGE_CASE_ROWS]
    pieces = packed_pieces(
        spark, folder_of(documents=make_documents(spark, rows))
    ).collect()
    encoded_docs = [(row[0], [*token_ids(row[1]), 1]) for row in rows]
    ids_by_key = {(doc_id, len(ids)): ids for doc_id, ids in encoded_docs}
    coverage = Counter()
    for piece in pieces:
        span = range(piece.start, piece.start + piece.length)
        ids = ids_by_key[piece.doc_id, piece.doc_tokens][span.start : span.stop]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        coverage.update((piece.doc_id, piece.doc_tokens, pos) for pos in span)
    assert coverage == Counter(
        (doc_id, len(ids), pos)
        for doc_id, ids in encoded_docs
        for pos in range(len(ids))
    )
    *full_sizes, last_size = (
        window.total() for window in _count_tokens_by_window(pieces)
    )
    assert set(full_sizes) == {2048} and last_size <= 2048


def test_windows_match_corpus_source_mix_regardless_of_partitioning(
    spark, as_if_huge, configure
):
    docs = make_documents(spark, ROWS)
    pieces = pack_documents(docs, window=100).collect()
    windows = _count_tokens_by_window(pieces)
    corpus_counts = sum(windows, Counter())
    cumulative_counts = Counter()
    for window_number, window in enumerate(windows[:-1], start=1):
        cumulative_counts += window
        for source, num_tokens in corpus_counts.items():
            expected = 100 * num_tokens / corpus_counts.total()
            assert (
                abs(window[source] - expected) <= 4
                and abs(cumulative_counts[source] - window_number * expected) <= 4
            )

    configure("spark.sql.shuffle.partitions", 9)
    assert counted(pack_documents(docs.repartition(7), window=100)) == counted(pieces)


def test_target_shares_hold_until_source_is_exhausted_and_small_sources_share_queue(
    spark,
):
    pieces = pack_documents(
        make_documents(spark, ROWS), {"code": 0.5}, 100, max_queues=1
    ).collect()
    windows = _count_tokens_by_window(pieces)
    code_counts = [window["code"] for window in windows if window["code"]]
    assert all(abs(num_tokens - 50) <= 2 for num_tokens in code_counts[:-1])
    assert 10 < len(code_counts) < len(windows) / 2
    assert all(window.total() == 100 for window in windows[:-1])
    assert sum(piece.length for piece in pieces) == sum(
        len(token_ids(row[1])) + 1 for row in ROWS
    )


@pytest.mark.parametrize("targets", [[], [0.001], [0.6, 0.4]])
def test_closed_form_schedule_matches_deficit_round_robin_simulation(targets):
    totals = [40, 700, 0, 3, 251]
    schedule = RoundRobinSchedule.plan(totals, targets, round_tokens=16)
    remaining = list(totals)
    deficits = [Fraction(0)] * len(totals)
    stream = []
    while sum(map(bool, remaining)) > 1 and len(stream) < 740:
        for queue, quantum in enumerate(schedule.quanta):
            deficits[queue] += Fraction(quantum, 1 << 16)
            emitted = min(int(deficits[queue]), remaining[queue])
            deficits[queue] -= emitted
            remaining[queue] -= emitted
            stream += [queue] * emitted
    assignments = np.full(sum(totals), -1)
    for queue, total in enumerate(totals):
        for chunk in np.array_split(np.arange(total), 3):
            assignments[schedule.places(queue, chunk)] = queue
    assert assignments[: len(stream)].tolist() == stream and assignments.min() >= 0


@pytest.mark.parametrize(("words", "last_length"), [(10, 8), (11, 4)])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, words, last_length
):
    pieces = pack_documents(make_documents(spark, [(1, " a" * words)]), window=8)
    first, last = sorted(assemble_sequences(pieces, window=8).collect())
    ids = [*token_ids(" a" * words), 1]
    assert first.input_ids + last.input_ids == ids + [0] * (8 + last_length - len(ids))


def test_rejects_target_shares_summing_above_one(spark):
    with pytest.raises(ValueError, match="shares"):
        pack_documents(make_documents(spark, []), {"web": 0.8, "code": 0.3})
