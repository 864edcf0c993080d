"""Test suffix sorting and substring deduplication against brute force."""

import hashlib
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from fareweather.llm.queries import repeated_passages
from fareweather.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.samples import EDGE_CASE_ROWS, counted, make_documents, generate_text

PASSAGE = generate_text(0, 80).encode("ascii", "ignore").decode()
ROWS = [
    (1, PASSAGE),
    (2, f"<{PASSAGE[:49]}>"),
    (3, f"<{PASSAGE[:50]}>"),
    (4, PASSAGE[:60] + PASSAGE[200:260] + "|" + PASSAGE[300:]),
    (5, generate_text(5, 20) * 3),
    (6, PASSAGE[100:130]),
    (7, PASSAGE[130:160]),
    (8, "é" * 25 + "è"),
    (9, "é" * 26 + "ê"),
    (10, "x" * 55),
    *(
        (
            n,
            f"{generate_text(n, 12)} {PASSAGE[n % 7 : 45 + n % 30]} {generate_text(-n, 9)}",
        )
        for n in range(11, 101)
    ),
    *EDGE_CASE_ROWS,
]


def _expected(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID, size in bytes, removed spans and remaining bytes."""
    ranked_texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, text in sorted(ranked_texts):
        for start in range(len(text) - length + 1):
            min_rank_by_window.setdefault(text[start : start + length], rank)
    results = []
    for (doc_id, _), (rank, text) in zip(rows, ranked_texts, strict=True):
        is_duplicate = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if min_rank_by_window[text[start : start + length]] < rank:
                is_duplicate[start : start + length] = True
        bounds = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        remaining = np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()
        results.append(
            (
                doc_id,
                len(text),
                tuple(zip(bounds[::2], bounds[1::2], strict=True)),
                remaining,
            )
        )
    return results


def test_digests_match_brute_force(spark, folder_of, rows):
    result_df = repeated_passages(
        spark, folder_of(documents=make_documents(spark, rows))
    )
    assert counted(result_df) == counted(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in _expected(rows, 50)
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_two_letter_alphabet_matches_brute_force_regardless_of_anchor_skew(
    request, spark, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(1)
    rows = [(rng.randrange(150), "".join(rng.choices("ab", k=n))) for n in range(200)]
    results = remove_duplicate_substrings(
        make_documents(spark, rows), length=16, passes=2
    ).collect()
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in results
    ]
    assert counted(actual) == counted(_expected(rows, 16))
