"""Quality rules with short-circuit evaluation, using only built-in Spark functions.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Rules are
profiled on a sample and ordered by rejections per unit of time. The sample affects only that order:
whether a document is kept depends solely on its own text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    get,
    greatest,
    isnull,
    java_method,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from fareweather.llm.corpus import select_texts, normalized_text
from fareweather.llm.expressions import bind

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8
SAMPLE_ROWS = 2_000

type Measure = Callable[[str], Column]


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    """Count duplicate items, excluding the first occurrence of each."""
    return size(items) - size(array_distinct(items))


def _count_duplicate_chars(lines: Column) -> Column:
    return F.length(array_join(lines, "")) - F.length(
        array_join(array_distinct(lines), "")
    )


def _find_duplicates_by(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose ``key`` is not unique. Items must sort by that key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return bind(sort_array(items), keep_duplicates)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words by repeatedly combining the hashes of its halves."""

    def combine_halves(hashes: Column, width: int) -> Column:
        count = greatest(size(hashes) - width, lit(0))
        halves = F.slice(hashes, 1, count), F.slice(hashes, 1 + width, count)
        return zip_with(*halves, lambda left, right: xxhash64(left, right))

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while width < REPEAT_WINDOW:
        hashes = bind(hashes, lambda half_hashes: combine_halves(half_hashes, width))
        width *= 2
    return hashes


def _candidate_window_starts(hashes: Column) -> Column:
    """Return the start indices of windows with duplicate hashes.

    Most texts have no duplicates, in which case the sort is skipped.
    """
    indexed_hashes = transform(
        hashes, lambda window_hash, i: shiftleft(window_hash, 32) + i
    )
    duplicates = _find_duplicates_by(indexed_hashes, lambda item: shiftright(item, 32))
    starts = transform(duplicates, lambda item: item.bitwiseAND(0xFFFFFFFF).cast("int"))
    return when(_count_duplicates(hashes) > 0, starts).otherwise(array())


def _repeated_window_starts(words: Column) -> Column:
    """Return the sorted start indices of repeated windows.

    Candidates are found by hash, then compared by text to rule out collisions.
    """

    def extract_window(start: Column) -> Column:
        window = array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return struct(window.alias("window"), start.alias("at"))

    candidates = bind(_window_hashes(words), _candidate_window_starts)
    return sort_array(
        _find_duplicates_by(
            transform(candidates, extract_window), lambda x: x["window"]
        )["at"]
    )


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda total, words: total + words)


def _count_consecutive_repeats(words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i + 1)))


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


# Each metric is a function of a text and its words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_chars": lambda text, _: F.length(text),
    "n_words": lambda _, words: size(words),
    # Total length of all words, in code points.
    "word_chars": lambda _, words: F.length(array_join(words, "")),
    "n_symbols": lambda text, _: _count_matches(text, "[#*$%&|<>]"),
    "n_capitals": lambda text, _: _count_matches(text, r"\p{Lu}"),
    "n_non_letters": lambda text, _: _count_matches(text, r"[^\p{L}\s\p{M}]"),
    # Words immediately followed by the same word.
    "n_stutters": lambda _, words: bind(words, _count_consecutive_repeats),
    # Non-blank lines that duplicate an earlier line, and their total length in code points.
    "n_dup_lines": lambda text, _: bind(_non_blank_lines(text), _count_duplicates),
    "dup_line_chars": lambda text, _: bind(
        _non_blank_lines(text), _count_duplicate_chars
    ),
    # Words covered by a repeated 8-gram, including its first occurrence.
    "n_repeat_words": lambda _, words: bind(
        bind(words, _repeated_window_starts), _count_covered_words
    ),
}


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate. ``rejects`` takes a function from metric name to column."""

    name: str
    rejects: Callable[[Measure], Column]


def max_percent_rule(
    name: str, numerator: str, denominator: str, percent: int
) -> QualityRule:
    """Build a rule that rejects documents where one metric exceeds a percentage of another."""
    return QualityRule(
        name, lambda measure: 100 * measure(numerator) > percent * measure(denominator)
    )


def _has_abnormal_word_length(measure: Measure) -> Column:
    mean_length = try_divide(measure("word_chars"), measure("n_words"))
    return bind(mean_length, lambda length: (length < 2) | (length > 15))


BASE_RULES = (
    QualityRule("too_few_words", lambda measure: measure("n_words") < 20),
    max_percent_rule("repeated_passages", "n_repeat_words", "n_words", 30),
)
RULES = (
    *BASE_RULES,
    max_percent_rule("repeated_lines", "dup_line_chars", "n_chars", 30),
    max_percent_rule("stuttering", "n_stutters", "n_words", 30),
    max_percent_rule("symbols", "n_symbols", "n_chars", 5),
    max_percent_rule("shouting", "n_capitals", "n_chars", 40),
    max_percent_rule("few_letters", "n_non_letters", "n_chars", 35),
    QualityRule("odd_word_length", _has_abnormal_word_length),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: QualityRule
    rejected_share: float
    nanoseconds: float

    @property
    def rejections_per_cost(self) -> float:
        return self.rejected_share / max(self.nanoseconds, 1.0)


def _make_metric_resolver(
    text: Column, words: Column, reported: Sequence[str] = ()
) -> Measure:
    """Build a resolver that reads ``reported`` metrics from columns and computes others lazily."""

    def resolve_metric(name: str) -> Column:
        return (
            col(name) if name in reported else METRICS[name](text, words).cast("bigint")
        )

    return resolve_metric


def _with_metrics(
    docs: DataFrame, reported: Sequence[str]
) -> tuple[DataFrame, Measure]:
    """Return the texts with ``words`` and the reported metrics added, plus a metric resolver."""
    text, words = col("text"), col("words")
    metric_columns = {
        name: _make_metric_resolver(text, words)(name) for name in reported
    }
    df = (
        select_texts(docs)
        .withColumn("words", _extract_words(text))
        .withColumns(metric_columns)
    )
    return df, _make_metric_resolver(text, words, reported)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reported: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Run every rule on about ``sample_rows`` documents and rank them by rejections per cost.

    The ``reported`` metrics are always computed, so they do not count towards a rule's cost. Ties
    go to the cheaper rule. If the input is empty, the original rule order is preserved.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample, measure = _with_metrics(docs.sample(fraction, seed=0), reported)
    # Array elements are evaluated in order, so each rule runs between two timestamps. The lambda
    # prevents Spark from precomputing subexpressions shared by several rules.
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")
    trace_exprs = [nano_time]
    for rule in rules:
        trace_exprs += [
            bind(lit(0), lambda _: rule.rejects(measure)).cast("bigint"),
            nano_time,
        ]
    trace = col("trace")
    agg_exprs = [
        array(avg(trace[i]), avg(trace[i + 1] - trace[i - 1]))
        for i in range(1, len(trace_exprs), 2)
    ]
    means = (
        sample.select(array(*trace_exprs).alias("trace"))
        .agg(array(*agg_exprs))
        .first()[0]
    )
    profiles = [
        RuleProfile(rule, rejection_rate or 0.0, cost or 0.0)
        for rule, (rejection_rate, cost) in zip(rules, means, strict=True)
    ]
    return sorted(
        profiles,
        key=lambda profile: (-profile.rejections_per_cost, profile.nanoseconds),
    )


def _first_failed_rule(profiles: Sequence[RuleProfile], measure: Measure) -> Column:
    failures = [
        when(profile.rule.rejects(measure), profile.rule.name) for profile in profiles
    ]
    return coalesce(*failures, lit(None).cast("string"))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reported: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the ``reported`` metrics, ``kept`` and ``rejected_by`` for each row.

    ``rejected_by`` names the first failed rule. Rule order depends on timings, so it may vary
    between runs for a document that fails several rules; ``kept`` is deterministic. A rule that
    evaluates to null passes. Null and empty texts fail the word count rule; long texts are not
    truncated. Rows are evaluated independently, regardless of their ids. Other columns are
    ignored, and empty input produces empty output.
    """
    profiles = profile_rules(docs, rules, reported, sample_rows)
    df, measure = _with_metrics(docs, reported)
    evaluated = df.withColumn("rejected_by", _first_failed_rule(profiles, measure))
    return evaluated.select(
        "doc_id", *reported, isnull("rejected_by").alias("kept"), "rejected_by"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged and without a shuffle."""
    profiles = profile_rules(docs, rules, sample_rows=sample_rows)

    def get_rejection_reason(text: Column) -> Column:
        return bind(
            _extract_words(text),
            lambda words: _first_failed_rule(
                profiles, _make_metric_resolver(text, words)
            ),
        )

    return docs.filter(bind(normalized_text(), get_rejection_reason).isNull())
