"""Test the indexed secret scan against a full regex scan. All credentials are dummy values."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareweather.llm import secret_scan
from fareweather.llm.queries import secret_findings
from fareweather.llm.trigrams import (
    MATCH_ALL,
    Query,
    find_candidates,
    build_trigram_index,
    build_trigram_query,
)
from tests.compare import get_physical_plan
from tests.llm.samples import EDGE_CASE_ROWS, counted, make_documents, generate_text

# Base rules as plain regexes: (kind, pattern, capture group, minimum group length).
BASE = [
    ("assign", secret_scan.BASE_RULES[0].pattern, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
EXTRA_SECRETS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "1" * 10,
    "stripe": "sk_live_" + "X" * 16,
    "google": "AIza" + "X" * 35,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "url_login": "://user:made-up@",
}
_PIECES = (
    "token|PassWD|api_key|ApiKey|ſecret|=| : |'|AKIA|X1X1X1X1|0123456789ab|abc|😀| |\n"
)
_rng = random.Random(0)
ROWS = [
    (n - 70, "".join(_rng.choices(_PIECES.split("|"), k=n))) for n in range(200)
] + [
    (300, "token=token = abcdefg"),
    (301, "﻿😀 secret=" + "0f" * 15 + "﻿ " + "é token=123456" * 5_000),
    (None, "AKIA" + "X" * 16),
    (9006, generate_text(1, 30) + " password: hunter22"),
    *((400 + n, f"é {secret} é") for n, secret in enumerate(EXTRA_SECRETS.values())),
    *EDGE_CASE_ROWS,
]


def _expected_spans(text: str | None, rules) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def _format_spans(spans) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def _matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        _matches_query(part, text) for part in query.parts
    )


def test_findings_match_full_regex_scan(spark, folder_of, rows):
    expected = []
    for doc_id, text in rows:
        base_spans = _expected_spans(text, BASE)
        counts = (sum(span[0] == kind for span in base_spans) for kind, *_ in BASE)
        digest = hashlib.sha256(_format_spans(base_spans).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                _format_spans(_expected_spans(text, secret_scan.RULES)),
            )
        )
    findings_df = secret_findings(
        spark, folder_of(documents=make_documents(spark, rows))
    )
    assert counted(findings_df) == counted(expected)
    assert not re.search("Python|Arrow", get_physical_plan(findings_df))


def test_full_index_with_shuffle_join_matches_full_regex_scan(spark, as_if_huge):
    docs = make_documents(spark, ROWS)
    results = secret_scan.find_secrets(docs, index=build_trigram_index(docs)).collect()
    expected = [
        (doc_id, _format_spans(_expected_spans(text, secret_scan.RULES)))
        for doc_id, text in ROWS
    ]
    assert counted(
        (row.doc_id, _format_spans(row.spans)) for row in results
    ) == counted(expected)
    assert all(
        any(rule.kind in spans for _, spans in expected) for rule in secret_scan.RULES
    )


def test_masking_replaces_only_secret_spans(spark):
    def mask_text(text: str | None) -> str | None:
        parts, cursor = [], 0
        for _, start, end in _expected_spans(text, secret_scan.RULES):
            parts += [text[cursor:start], secret_scan.MASK] if start >= cursor else []
            cursor = max(cursor, end)
        return text and "".join(parts) + text[cursor:]

    docs = make_documents(spark, ROWS)
    masked_df = secret_scan.mask_secrets(docs)
    rows = masked_df.collect()
    assert masked_df.dtypes == docs.dtypes
    assert counted(row[:2] for row in rows) == counted(
        (doc_id, mask_text(text)) for doc_id, text in ROWS
    )
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    assert not any(_expected_spans(row.text, BASE) for row in rows)


def test_postings_are_intersected_per_document(spark):
    rows = {
        0: "a TOKEN",
        1: "tok ken",
        2: "oke",
        63: "ken oke tok",
        64: "tok",
        -1: "key",
    }.items()
    query = build_trigram_query("token|key")
    candidates_df = find_candidates(
        build_trigram_index(make_documents(spark, rows), query.trigrams()),
        {"hit": query},
    )
    assert counted(candidates_df) == counted([(0, 1 - 2**63), (-1, -(2**63))])


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "ab|cde", "(abc)*", "a.c", r"abc\p{L}", "[a[b]]cde", "ééé"],
)
def test_regex_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigrams_span_optional_characters_and_character_classes():
    query = build_trigram_query("(?i)API_?k[ei]")
    assert query.trigrams() == {"api", "pik", "ike", "iki", "pi_", "i_k", "_ke", "_ki"}
    assert not _matches_query(query, "api pi_ ike")


_ATOMS = st.sampled_from(["a", "b", "C", "abc", "[ab]", "[^a]", ".", r"\d"])
_PATTERNS = st.recursive(
    _ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=5).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda branches: f"(?:{'|'.join(branches)})"
        ),
        st.builds(
            "({}){}".format, inner, st.sampled_from(["?", "{0,2}", "{1,2}", "{2}"])
        ),
    ),
    max_leaves=10,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(_PATTERNS, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert _matches_query(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )
