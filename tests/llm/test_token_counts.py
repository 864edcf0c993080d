"""Test incremental counts from token trees against re-encoding the full edited text."""

import os
import random
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from fareweather.llm import token_counts
from fareweather.llm.tokenizer import broadcast_tokenizer, word_encoder
from fareweather.sources.literals import literal_table
from fareweather.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_ROWS, counted, make_documents, token_ids

# Text fragments that merge or split pre-tokens when concatenated.
PIECES = [
    " ",
    " ",
    " ",
    "\n",
    " ",
    "\x1c",
    "a",
    "re",
    "'",
    "s",
    "7",
    ".",
    "é😀",
    "<|endoftext|>",
]
EDIT_LOG_SCHEMA = (
    "doc_id bigint, edit_no int, start bigint, length bigint, replacement string"
)


def _make_edge_case_text(rng: random.Random, num_pieces: int) -> str:
    return "".join(rng.choices(PIECES, k=num_pieces))


def _assert_matches_full_encoding(spark, texts: list[str]) -> None:
    encoded = word_encoder(broadcast_tokenizer(spark).value).encode(pa.array(texts))
    ids_per_text = np.split(encoded.ids, encoded.word_bounds[encoded.text_bounds[1:-1]])
    assert [ids.tolist() for ids in ids_per_text] == list(map(token_ids, texts))


def test_per_word_encoding_matches_full_encoding(spark):
    rng = random.Random(0)
    _assert_matches_full_encoding(
        spark, [_make_edge_case_text(rng, size % 25) for size in range(3_000)]
    )


def test_fast_paths_match_full_encoding_for_all_letters_and_whitespace(spark):
    chars = list(map(chr, range(0x110000)))
    letter_batches = map("".join, batched(filter(str.isalpha, chars), 12))
    whitespace_texts = (
        f"a{space} \n{space}\n\nb" for space in filter(str.isspace, chars)
    )
    _assert_matches_full_encoding(
        spark, [*(f" s{batch}s," for batch in letter_batches), *whitespace_texts]
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_counts_stay_exact_after_two_batches_of_random_edits(spark):
    rng = random.Random(1)
    texts = {n: _make_edge_case_text(rng, 4 * n) for n in range(200)}
    trees = token_counts.build_token_trees(make_documents(spark, texts.items()))
    for _ in range(2):
        edit_log = []
        for doc_id, text in texts.items():
            for edit_no in range(doc_id % 12):
                start = rng.randint(0, len(text))
                length = rng.choice([0, 1, 2, 150])
                replacement = _make_edge_case_text(rng, rng.choice([0, 1, 1, 2, 400]))
                edit_log.append((doc_id, edit_no, start, length, replacement))
                texts[doc_id] = text = (
                    text[:start] + replacement + text[start + length :]
                )
        rng.shuffle(edit_log)
        trees = token_counts.apply_edit_log(
            trees, literal_table(spark, edit_log, EDIT_LOG_SCHEMA)
        )
    results = trees.collect()
    assert {row.doc_id: row.text for row in results} == texts
    for row in results:
        assert (row.n_tokens, row.char_sums[1]) == (
            len(token_ids(row.text)),
            len(row.text),
        )
        for sums in (row.char_sums, row.token_sums):
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_edge_case_rows_and_edits_give_exact_counts_and_reencode_only_nearby_text(
    spark,
):
    edits = expr(
        "array(NULL, (NULL, 5, 'lost'), (-3, NULL, 'Re: '), (99999999, 9, ' end'), (0, 1, NULL))"
    )
    trees = token_counts.build_token_trees(make_documents(spark, EDGE_CASE_ROWS))
    results = token_counts.apply_edits(trees, edits).collect()
    assert counted(
        (r.doc_id, r.first_tokens, r.n_tokens, r.n_edits) for r in results
    ) == counted(
        (doc_id, len(token_ids(text)), len(token_ids(f"e: {text or ''} end")), 3)
        for doc_id, text in EDGE_CASE_ROWS
    )
    (longest_doc,) = (row for row in results if row.doc_id == 9004)
    assert longest_doc.reencoded_chars < 600 < 100_000 < len(longest_doc.text)


@pytest.mark.parametrize("history_bytes", [0, 1_000, 10**6])
def test_streamed_and_in_memory_edit_histories_give_same_trees(
    spark, as_if_huge, history_bytes
):
    rng = random.Random(2)
    hot_key_edits = [
        (9006, n, rng.randint(0, 250), n % 3, _make_edge_case_text(rng, n % 4))
        for n in range(1_500)
    ]
    # Listed in application order: a null edit_no first, then a tied edit_no and a duplicate edit.
    edge_case_edits = [
        (9001, None, 5, None, "abc"),
        (9001, 1, 0, 1, None),
        *[(9001, 1, 2, 0, " d")] * 2,
    ]
    ignored_edits = [
        (9001, 2, None, 1, "lost"),
        (None, 1, 0, 1, "lost"),
        (1, 1, 0, 1, "lost"),
    ]
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        text = text or ""
        doc_edits = [
            edit[2:] for edit in hot_key_edits + edge_case_edits if edit[0] == doc_id
        ]
        for start, length, replacement in doc_edits:
            text = text[:start] + (replacement or "") + text[start + (length or 0) :]
        expected.append((doc_id, text, len(token_ids(text)), len(doc_edits)))

    edit_log = [*hot_key_edits, *edge_case_edits, *ignored_edits]
    rng.shuffle(edit_log)
    trees = materialize(
        token_counts.build_token_trees(make_documents(spark, EDGE_CASE_ROWS))
    )
    result_df = token_counts.apply_edit_log(
        trees,
        literal_table(spark, edit_log, EDIT_LOG_SCHEMA),
        history_bytes=history_bytes,
    )
    assert counted(result_df, "doc_id", "text", "n_tokens", "n_edits") == counted(
        expected
    )
