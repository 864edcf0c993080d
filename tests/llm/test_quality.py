"""Test quality metrics against a Python reference, plus rule ordering and short-circuiting."""

import random
import re
from collections import Counter

from fareweather.llm import quality
from fareweather.llm.corpus import read_table
from fareweather.llm.quality import QualityRule
from fareweather.llm.queries import quality_verdicts
from tests.compare import get_physical_plan
from tests.llm.samples import EDGE_CASE_ROWS, counted, make_documents, generate_text

_rng = random.Random(0)
_PIECES = ["a ", "a ", "b ", "b\n", "é\r\n", "\n", "#😀 ", "\x1c", "\x85\xa0"]
ROWS = [
    *((n, "".join(_rng.choices(_PIECES[: 3 + n % 7], k=n))) for n in range(150)),
    # The repeated-word ratio is exactly 30% in the first row and above 30% in the second.
    *(
        (
            200 + n,
            f"{generate_text(1, 9)} {generate_text(2, 42 - n)} {generate_text(1, 9)}",
        )
        for n in (0, 1)
    ),
    *EDGE_CASE_ROWS,
]


def _expected_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(quality.WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_python_reference(spark, folder_of, rows):
    verdicts_df = quality_verdicts(
        spark, folder_of(documents=make_documents(spark, rows))
    )
    results = verdicts_df.collect()
    assert counted(row[:-1] for row in results) == counted(
        (doc_id, *_expected_metrics(text)) for doc_id, text in rows
    )
    assert not any(row.kept for row in results if row.base_failed)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(verdicts_df))


def test_each_rule_rejects_low_quality_text_and_accepts_prose(spark):
    # Synthetic text, deliberately corrupted to fail each rule.
    words = generate_text(3, 60).split()
    failing_text_by_rule = {
        "too_few_words": generate_text(3, 19),
        "repeated_passages": " ".join(words * 2),
        "repeated_lines": "".join(f"{word}\nShare this page\n" for word in words),
        "stuttering": " ".join(word for word in words for _ in range(3)),
        "symbols": " | ".join(words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(f"{word} {n:09}" for n, word in enumerate(words)),
        "odd_word_length": " ".join(word * 9 for word in words),
    }
    for rule in quality.RULES:
        docs = make_documents(
            spark, [(1, generate_text(3, 60)), (2, failing_text_by_rule[rule.name])]
        )
        verdicts_df = quality.evaluate_quality(docs, [rule])
        assert counted(verdicts_df) == counted([(1, True, None), (2, False, rule.name)])


def test_rules_are_ordered_by_rejections_per_cost(spark):
    docs = make_documents(
        spark, [(n, generate_text(n, 4_000) + "#" * (n % 2)) for n in range(60)]
    )
    rules = [
        QualityRule("idle", lambda metric: metric("n_chars") < 0),
        QualityRule(
            "dear", lambda metric: metric("n_repeat_words") + metric("n_symbols") > 0
        ),
        QualityRule("cheap", lambda metric: metric("n_symbols") > 0),
    ]
    profiles = quality.profile_rules(docs, rules)
    ranked = [(profile.rule.name, profile.rejected_share) for profile in profiles]
    assert ranked == [("cheap", 0.5), ("dear", 0.5), ("idle", 0.0)]


def test_rules_short_circuit_after_first_rejection(spark, monkeypatch):
    too_short = QualityRule("short", lambda metric: metric("n_words") < 3)
    divides_by_zero = QualityRule("unsafe", lambda metric: 1 / metric("n_words") > 1)
    profiles = [
        quality.RuleProfile(rule, 0, 0) for rule in (too_short, divides_by_zero)
    ]
    monkeypatch.setattr(quality, "profile_rules", lambda *_, **__: profiles)
    docs = make_documents(spark, [(1, ""), (2, "three whole words")]).repartition(2)
    assert counted(quality.filter_by_quality(docs), "doc_id") == counted([(2,)])


def test_filter_output_is_independent_of_profiling_sample(spark):
    docs = make_documents(spark, ROWS)
    kept_counts = counted(quality.evaluate_quality(docs).filter("kept"), "doc_id")
    assert [kept_counts[doc_id,] for doc_id in (200, 201, 9004, 9006)] == [1, 0, 1, 3]
    assert (
        counted(quality.filter_by_quality(docs, sample_rows=0), "doc_id") == kept_counts
    )


def test_verdicts_agree_with_labels(spark, usual_dir):
    labels = read_table(spark, usual_dir, "labels")
    labeled_df = (
        quality_verdicts(spark, usual_dir)
        .join(labels, "doc_id")
        .filter("n_words >= 20")
    )
    confusion = counted(labeled_df, "quality", "kept")
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )
