"""Test that every pipeline stage is applied, including on edge-case rows and empty tables."""

import numpy as np
import pytest

import corpus_pipeline
from fareweather.llm import queries
from fareweather.llm.corpus import DOCUMENT_COLUMNS, read_table
from fareweather.llm.token_counts import build_token_trees
from fareweather.sources.literals import literal_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    counted,
    make_documents,
    generate_text,
    token_ids,
)

ITEM = generate_text(77, 30)


@pytest.fixture
def corpus_of(spark, folder_of):
    def write_corpus(rows) -> str:
        benchmark = literal_table(spark, [(1, ITEM)], "item_id bigint, text string")
        return folder_of(documents=make_documents(spark, rows), benchmark=benchmark)

    return write_corpus


def test_pipeline_packs_only_filtered_and_masked_text(spark, corpus_of):
    rows = [
        # Low-quality row that deduplication would keep over its near duplicate if not filtered first.
        (1, generate_text(1, 90).upper(), "web"),
        (2, generate_text(1, 90), "web"),
        (3, generate_text(1, 90).replace(" ", "  "), "books"),
        (4, f"{generate_text(4, 50)} {ITEM}", "books"),
        # The password is a dummy value.
        (5, f"{generate_text(5, 50)} password=hunter22 {generate_text(6, 9)}", None),
        (6, None, "web"),
    ]
    tokens_by_doc = {}
    pieces = corpus_pipeline.run(spark, corpus_of(rows)).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert tokens_by_doc == {
        2: [*token_ids(generate_text(1, 90)), 1],
        5: [*token_ids(f"{generate_text(5, 50)} [REDACTED] {generate_text(6, 9)}"), 1],
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [3, 5, 6, 7, 8, 9, 10, 12]),
        ("near_dedup", [0, 3, 4, 5, 7, 10, 12, 13]),
        ("decontamination", range(len(EDGE_CASE_ROWS))),
        ("secret_masking", range(len(EDGE_CASE_ROWS))),
    ],
)
def test_stage_retains_expected_edge_case_rows(spark, corpus_of, name, kept):
    corpus_dir = corpus_of(EDGE_CASE_ROWS)
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, read_table(spark, corpus_dir, "documents"), corpus_dir)
    expected_df = make_documents(spark, [EDGE_CASE_ROWS[i] for i in kept]).select(
        DOCUMENT_COLUMNS
    )
    assert result_df.dtypes == expected_df.dtypes and counted(result_df) == counted(
        expected_df
    )


def test_empty_tables_give_empty_results(spark, folder_of):
    corpus_dir = folder_of(
        documents=make_documents(spark, []),
        benchmark=literal_table(spark, [], "item_id bigint, text string"),
        labels=literal_table(spark, [], "doc_id bigint, quality int, toxic int"),
        pages=literal_table(spark, [], "page_id bigint, url string, html string"),
    )
    for query in (
        corpus_pipeline.run,
        queries.benchmark_contamination,
        queries.document_licenses,
        queries.near_duplicates,
        queries.quality_verdicts,
        queries.repeated_passages,
        queries.secret_findings,
        queries.toxicity_severity,
        queries.warc_round_trip,
    ):
        assert query(spark, corpus_dir).collect() == []
    assert build_token_trees(make_documents(spark, [])).collect() == []
