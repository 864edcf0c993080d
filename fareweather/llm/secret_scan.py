"""Detect and mask credentials using only built-in Spark functions.

Each rule's regex is evaluated only on the candidate documents selected by the trigram index. A
rule with no required trigrams is evaluated on all documents.
"""

import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from fareweather.llm import trigrams
from fareweather.llm.corpus import normalized_text
from fareweather.llm.expressions import bind, prefix_scan
from fareweather.operators.joins import lookup_join
from fareweather.sources.scratch import materialize

MASK = "[REDACTED]"


class SecretRule(NamedTuple):
    """A regex rule that detects one kind of secret.

    Matches are leftmost and non-overlapping. Matches whose capture ``group`` is shorter than
    ``min_length`` are then dropped. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The additional rules follow the published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", "gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)


def _find_rule_spans(text: Column, rule: SecretRule) -> Column:
    """Return the rule's match spans, deriving offsets from the lengths of matches and gaps."""

    def get_match_lengths(group: int) -> Column:
        matches = regexp_extract_all(text, lit(rule.pattern), group)
        return transform(matches, lambda match: F.length(match))

    def build_spans(match_lengths: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(match_lengths))
        offset_deltas = zip_with(
            gaps, match_lengths, lambda gap, length: F.length(gap) + length
        )
        spans = zip_with(
            prefix_scan(offset_deltas, operator.add),
            match_lengths,
            lambda end, length: struct((end - length).alias("start"), end.alias("end")),
        )
        valid_spans = zip_with(
            spans,
            get_match_lengths(rule.group),
            lambda span, length: when(length >= rule.min_length, span),
        )
        return when(
            size(match_lengths) > 0,
            F.filter(valid_spans, lambda span: span.isNotNull()),
        )

    return bind(get_match_lengths(0), build_spans)


def _find_all_spans(
    text: Column, rules: Sequence[SecretRule], rule_conditions: Sequence[Column]
) -> Column:
    """Return the spans of all rules that apply to the row, sorted by start, then rule order."""

    def get_tagged_spans(rule_idx: int) -> Column:
        spans = transform(
            when(rule_conditions[rule_idx], _find_rule_spans(text, rules[rule_idx])),
            lambda span: struct(
                span["start"].alias("start"),
                lit(rule_idx).alias("rule"),
                span["end"].alias("end"),
            ),
        )
        return coalesce(spans, array())

    kinds = lit([rule.kind for rule in rules])
    return transform(
        sort_array(concat(*map(get_tagged_spans, range(len(rules))))),
        lambda span: struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with its ``text`` and detected ``spans``."""
    queries = {
        f"rule_{i}": trigrams.build_trigram_query(rule.pattern)
        for i, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    scan_df = docs.select(
        struct("*").alias("doc"),
        normalized_text(),
        trigrams.id_block().alias("block"),
        trigrams.id_bit().alias("bit"),
    )
    if indexed_queries:
        if index is None:
            required_trigrams = set().union(
                *(query.trigrams() for query in indexed_queries.values())
            )
            index = trigrams.build_trigram_index(docs, required_trigrams)
        candidates_df = materialize(trigrams.find_candidates(index, indexed_queries))
        scan_df = lookup_join(scan_df, candidates_df, ["block"], "left")
    rule_conditions = [
        col(name).bitwiseAND(col("bit")) != 0 if name in indexed_queries else lit(True)
        for name in queries
    ]
    return scan_df.select(
        "doc",
        "text",
        _find_all_spans(col("text"), rules, rule_conditions).alias("spans"),
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, an array of ``(kind, start, end)``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then rule order. ``index`` is the stored output of ``build_trigram_index`` for the same
    documents; it is built on demand if omitted.

    Null and empty texts have no spans, and long texts are not truncated. Each row is scanned
    independently, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules, index).select(
        "doc.doc_id", "spans"
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping spans in the text with a single mask."""

    def build_masked_text(utf32_bytes: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve the content.
            slice_bytes = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), slice_bytes), "UTF-32")

        def build_masked_chunk(span: Column, span_idx: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, span_idx - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), lit(mask)),
            )

        suffix = slice_text(element_at(running_max_ends, -1), F.length(text))
        return concat(array_join(transform(spans, build_masked_chunk), ""), suffix)

    # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start.
    return bind(
        encode(text, "UTF-32"),
        lambda utf32: bind(
            prefix_scan(spans["end"], greatest),
            lambda ends: build_masked_text(utf32, ends),
        ),
    )


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    mask: str = MASK,
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with ``mask``, keeping all rows and columns.

    If present, ``n_chars`` is updated to the length of the masked text. Rows without secrets,
    including those with null text, are unchanged.
    """
    spans = col("spans")
    masked_text = when(size(spans) > 0, _mask_spans(col("text"), spans, mask))
    masked_df = _scan_documents(docs, rules, index).select(
        "doc", masked_text.alias("masked")
    )
    updated_columns = {"text": col("masked"), "n_chars": F.length("masked")}
    return masked_df.select(
        *(
            coalesce(updated_columns.get(name, lit(None)), col("doc")[name]).alias(name)
            for name in docs.columns
        )
    )
