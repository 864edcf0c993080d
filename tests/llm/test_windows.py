"""Tests that the prefilter keeps all contaminated documents and avoids rescans for large benchmarks."""

import pytest

from fareweather.llm.corpus import select_texts
from fareweather.llm.decontamination import find_benchmark_matches
from fareweather.llm.windows import SIEVE_BITS, SimilarityConfig, prefilter_documents
from fareweather.sources.literals import literal_table
from tests.llm.samples import EDGE_CASE_ROWS, counted, make_documents, generate_text

ITEMS = [(n, generate_text(500 + n, 5 + 11 * n)) for n in range(6)]
CONTAMINATED_DOCS = [
    (n, f"{generate_text(n, 40 * (n % 2))} {item.upper()}") for n, item in ITEMS
]
# These share only a phrase with a benchmark item, too little overlap to be match candidates.
PARTIAL_OVERLAP_DOCS = [
    (10 + n, " ".join([generate_text(n, 30), *item.split()[:7]]))
    for n, item in ITEMS[2:]
]


def _make_benchmark(spark, items):
    return literal_table(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("bits", [1, 100, SIEVE_BITS])
def test_prefilter_has_no_false_negatives_at_any_bitmap_size(spark, bits):
    docs_df = select_texts(make_documents(spark, [*CONTAMINATED_DOCS, *EDGE_CASE_ROWS]))
    candidates, non_candidates = map(
        counted,
        prefilter_documents(
            docs_df, _make_benchmark(spark, ITEMS), SimilarityConfig(), bits
        ),
    )
    assert candidates >= counted(
        CONTAMINATED_DOCS
    ) and candidates + non_candidates == counted(docs_df)


@pytest.mark.parametrize(
    ("items", "kept"),
    [(ITEMS[2:], CONTAMINATED_DOCS[2:]), ([(1, "one")], []), ([], [])],
)
def test_prefilter_excludes_documents_with_low_overlap(spark, items, kept):
    docs_df = select_texts(
        make_documents(
            spark, [*CONTAMINATED_DOCS, *PARTIAL_OVERLAP_DOCS, *EDGE_CASE_ROWS]
        )
    )
    assert counted(
        prefilter_documents(
            docs_df, _make_benchmark(spark, items), SimilarityConfig()
        ).suspects
    ) == counted(kept)


def test_scans_documents_once_across_all_shards(spark):
    docs_df = make_documents(spark, [*CONTAMINATED_DOCS, *PARTIAL_OVERLAP_DOCS]).select(
        "doc_id", "text"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    matches_df = find_benchmark_matches(
        instrumented_df, _make_benchmark(spark, ITEMS), shard_bytes=1_500
    )
    assert counted(matches_df, "doc_id", "item_id") == counted((n, n) for n, _ in ITEMS)
    assert rows_read.value == len(CONTAMINATED_DOCS) + len(PARTIAL_OVERLAP_DOCS)
