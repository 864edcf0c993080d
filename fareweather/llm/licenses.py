"""Rule-based licence detection using built-in Spark functions, with no shuffle.

Each text is converted to a sequence of ids, one per known licence sentence. Rules are then applied
in order to match runs of consecutive ids (German, Manabe and Inoue, ASE 2010).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from fareweather.llm.corpus import select_texts
from fareweather.llm.expressions import bind
from fareweather.llm.license_rules import (
    CATEGORIES,
    LEGAL_STEMS,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# A sentence ends at terminal punctuation or at a line without words. Single line breaks are not
# boundaries, since notices are often wrapped, and neither is the "v." before a version number.
_SENTENCE_END = r"""[.!?](?<!\b[vV]\.)["')]*\s+|\n[^\p{L}\p{N}\n]*\n"""
_UNKNOWN, _PROSE = "unknown", "prose"


def _normalize_sentence(sentence: Column) -> Column:
    """Lowercase, standardise spellings, and strip punctuation, comment markers and line breaks."""
    lowercased = regexp_replace(lower(sentence), "licence", "license")
    standardized = regexp_replace(lowercased, "©", " copyright ")
    return trim(regexp_replace(standardized, r"[^\p{L}\p{N}]+", " "))


def _match_known_sentences(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids of the patterns found in a normalised sentence, ordered by position.

    Several can match, since a heading may be merged with the text after it. Returns
    ``[_UNKNOWN]`` if none match.
    """
    positions = [
        struct(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("at"),
            lit(name).alias("id"),
        )
        for name, pattern in patterns.items()
    ]
    matched_ids = sort_array(F.filter(array(*positions), lambda pos: pos["at"] > 0))[
        "id"
    ]
    return bind(
        matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(lit([_UNKNOWN]))
    )


def _extract_sentence_ids(
    text: Column, patterns: Mapping[str, str], stems: str
) -> Column:
    """Split a text into sentences and map them to sentence ids.

    Ordinary prose breaks a run of licence sentences; list item numbers are dropped and do not.
    """
    legal_pattern = f"(?i){stems}"
    sentences = F.filter(
        split(text, _SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}{2}")
    )
    ids = transform(
        sentences,
        lambda sentence: when(
            sentence.rlike(legal_pattern),
            bind(
                _normalize_sentence(sentence),
                lambda normalized: _match_known_sentences(normalized, patterns),
            ),
        ).otherwise(lit([_PROSE])),
    )
    return when(text.rlike(legal_pattern), flatten(ids)).otherwise(array())


def _build_sequence_pattern(sentences: str) -> str:
    return "".join(
        f"(?:<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>"
        for name in sentences.split()
    )


def _match_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the distinct indices of the matching rules, in order of appearance in the text.

    Each rule replaces its matches with its index, so later rules cannot match the same sentences.
    """
    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    for index, rule in enumerate(rules):
        pattern = f"(?:{_build_sequence_pattern(PREAMBLE)})?{_build_sequence_pattern(rule.sentences)}"
        sequence = regexp_replace(sequence, pattern, f"#{index}")
    rule_indices = regexp_extract_all(sequence, lit(r"#(\d+)"), 1).cast("array<int>")
    return when(size(ids) > 0, array_distinct(rule_indices)).otherwise(array())


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    stems: str = LEGAL_STEMS,
) -> DataFrame:
    """Detect the licences declared in each document.

    Returns one row per input row: ``doc_id``; ``licenses``, in order of appearance; the most
    restrictive ``license`` and its ``category`` (ties go to the earlier rule); the matched
    ``sentence_ids``; and ``n_unknown``, the number of sentences that contain a legal stem but
    match no pattern and may need review.

    Null and empty texts yield empty arrays and a null licence; long texts are not truncated. Rows
    are scanned independently, regardless of their ids. Other columns are ignored, and empty input
    produces empty output.
    """
    rule_lookup = array(
        *(
            struct(
                lit(-CATEGORIES.index(rule.category)).alias("leniency"),
                lit(index).alias("number"),
                lit(rule.license).alias("license"),
                lit(rule.category).alias("category"),
            )
            for index, rule in enumerate(rules)
        )
    )
    ids, matched_rules = col("ids"), col("found")
    return (
        select_texts(docs)
        .withColumn("ids", _extract_sentence_ids(col("text"), sentence_patterns, stems))
        .withColumn(
            "found",
            transform(_match_rules(ids, rules), lambda index: rule_lookup[index]),
        )
        .select(
            "doc_id",
            array_min(matched_rules)["license"].alias("license"),
            array_min(matched_rules)["category"].alias("category"),
            array_distinct(matched_rules["license"]).alias("licenses"),
            F.filter(ids, lambda x: ~x.isin(_UNKNOWN, _PROSE)).alias("sentence_ids"),
            size(F.filter(ids, lambda x: x == _UNKNOWN))
            .cast("bigint")
            .alias("n_unknown"),
        )
    )
