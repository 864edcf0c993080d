"""Test helpers for building document DataFrames. All texts are synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fareweather.llm.tokenizer import DEFAULT_FILE
from fareweather.sources.literals import literal_table

_SYLLABLES = "ba ke ri mo su ta ne lo vi zu schö gré ña wor pli dex".split()
# Column names the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "text_hash doc spans ids found block bit rule_0 score grade rank key group first fingerprint "
    "component_id is_first count copy queue origin start length kept n_words item_id edits masked "
    "payload digest original refers_to"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic sentences of synthetic words that resemble natural text."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


# Null, empty, blank and very long texts; duplicate texts and rows; null, duplicate and extreme IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, generate_text(9004, 30_000)),
    (9005, "x" * 70_000),
    (9006, generate_text(9006, 40)),
    (9006, generate_text(9006, 40)),
    (9006, generate_text(9106, 40)),
    (9007, generate_text(9006, 40)),
    (None, generate_text(9006, 40)),
    (None, generate_text(9008, 40)),
    (None, None),
    (-(2**63), "﻿😀 İ\x00ẞ   " + generate_text(9009, 30)),
    (2**63 - 2, "one"),
]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows.

    ``lang`` and any missing ``source`` are null, and ``CONFLICTING_COLUMNS`` are appended.
    """
    records = [
        (doc_id, text, None, *(source or [None]), None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return with_conflicting_columns(literal_table(spark, records, schema))


def counted(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or ["*"]).collect()
    return Counter(map(tuple, rows))


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def token_ids(text: str | None) -> list[int]:
    """Return the token IDs from encoding the full text in a single call."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids
