"""A trigram inverted index for finding the candidate documents of a regular expression.

A regex implies a Boolean query over the trigrams that every match must contain (Cox, "Regular
Expression Matching with a Trigram Index", 2012). A posting list is stored as one 64-bit bitmap per
block of ids, so a common trigram is spread over many rows, and intersections and unions are
bitwise operations. Executors run only built-in Spark functions.
"""

import operator
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftright,
    when,
)

from fareweather.llm.corpus import normalized_text
from fareweather.llm.expressions import bind

# Alternatives are not enumerated beyond these limits, which only makes a query less selective.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_STRINGS = 32


@dataclass(frozen=True)
class Query:
    """An AND or OR over ``parts``, each of which is a trigram or a subquery."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(True, ())

# Analysis of a subexpression: the exact set of strings it matches (if small), and its query.
type _Known = tuple[set[str] | None, Query]


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Collection[Query]) -> Query:
    return MATCH_ALL if MATCH_ALL in parts else Query(False, tuple(parts))


def _analyze_literals(strings: set[str]) -> _Known:
    clauses = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    minimal = sorted(
        sorted(clause)
        for clause in clauses
        if not any(other < clause for other in clauses)
    )
    return strings, _any_of([_all_of(clause) for clause in minimal])


def _analyze_char_class(members: list) -> _Known:
    codes: list[int] = []
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None, MATCH_ALL
        codes += [value] if opcode is syntax.LITERAL else range(value[0], value[1] + 1)
    if len(codes) > _MAX_CHAR_CLASS_SIZE or not all(
        0x20 <= code <= 0x7E for code in codes
    ):
        return None, MATCH_ALL
    return _analyze_literals({chr(code).lower() for code in codes})


def _analyze_node(opcode: int, value) -> _Known:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, value)])
        case syntax.IN:
            if (syntax.LITERAL, ord("[")) in value:
                raise re.error("Java may read this as a nested character class")
            return _analyze_char_class(value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _analyze_literals({""})
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.BRANCH:
            strings, queries = zip(*map(_analyze_sequence, value[1]), strict=True)
            return (
                (None, _any_of(queries))
                if None in strings
                else _analyze_literals(set().union(*strings))
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            strings, query = _analyze_sequence(body)
            if (min_repeats, max_repeats) == (0, 1) and strings:
                return _analyze_literals(strings | {""})
            return None, query if min_repeats else MATCH_ALL
    return None, MATCH_ALL


def _analyze_sequence(pieces: Iterable) -> _Known:
    """Concatenate adjacent nodes with known strings to capture the trigrams that span them."""
    conjuncts: list[Query] = []
    prefixes = {""}
    for node in pieces:
        strings, query = _analyze_node(*node)
        if strings and len(prefixes) * len(strings) <= _MAX_STRINGS:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in strings}
        else:
            conjuncts += [_analyze_literals(prefixes)[1], query]
            prefixes = strings or {""}
    return (
        (None, _all_of([*conjuncts, _analyze_literals(prefixes)[1]]))
        if conjuncts
        else _analyze_literals(prefixes)
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a query that the lower-cased text satisfies whenever ``pattern`` matches the text.

    Returns ``MATCH_ALL`` if no printable ASCII trigram is required, or if the pattern uses
    Java-only syntax.
    """
    try:
        return _analyze_sequence(syntax.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def _doc_id() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(0))


def id_block() -> Column:
    """Return the index of the 64-id block that contains the row's document."""
    return shiftright(_doc_id(), 6)


def id_bit() -> Column:
    """Return the bitmask of the row's document within its block."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(_doc_id(), 64).cast("int")
    )


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build the postings ``(trigram, block, members)`` of the lower-cased texts.

    By default all printable ASCII trigrams are indexed, so the index can be stored for future
    patterns. A one-off scan needs only the ``trigrams`` of its own queries. Rows with the same id
    share a bit, and null is treated as 0; this can cause false positives but no false negatives.
    """
    lowercased = lower(normalized_text())
    if trigrams is None:
        doc_trigrams = array_distinct(
            regexp_extract_all(lowercased, lit("(?=([ -~]{3}))"), 1)
        )
    else:
        requested = lit(sorted(trigrams)).cast("array<string>")
        doc_trigrams = bind(
            lowercased, lambda text: F.filter(requested, lambda x: text.contains(x))
        )
    postings = docs.select(
        explode(doc_trigrams).alias("trigram"),
        id_block().alias("block"),
        id_bit().alias("bit"),
    )
    return postings.groupBy("trigram", "block").agg(bit_or("bit").alias("members"))


def _evaluate_query(query: Query | str) -> Column:
    """Aggregate a block's postings into a bitmap of the documents that satisfy the query."""
    if isinstance(query, str):
        return bit_or(when(col("trigram") == query, col("members")).otherwise(0))
    bitwise_op = "bitwiseAND" if query.needs_all else "bitwiseOR"
    return reduce(
        lambda left, right: getattr(left, bitwise_op)(right),
        map(_evaluate_query, query.parts),
    )


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``block`` that has candidates, with a bitmap column named after each query.

    No query may be ``MATCH_ALL``.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    return (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(*(_evaluate_query(query).alias(name) for name, query in queries.items()))
        .filter(reduce(operator.or_, (col(name) != 0 for name in queries)))
    )
