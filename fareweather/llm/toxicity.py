"""Ordinal toxicity severity model, trained on labelled documents.

A document's features are binary term indicators for its words and their stems (prefixes), which
generalise to word forms not seen in training. Spark selects the terms most correlated with the
grade in a bounded sample, ordinal regression fits their weights, and scoring runs per partition.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    explode,
    left,
    length,
    lit,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from fareweather.llm.corpus import text_hash, select_texts
from fareweather.llm.ordinal import Features, fit_cumulative_logit
from fareweather.llm.tasks import Batches, Columns, split_by_bytes, map_batches
from fareweather.sources.scratch import materialize, scratch_scope

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 1_000
PENALTY = 0.5

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTHS = range(3, 8)
_PREFIX_LENGTH = _STEM_LENGTHS[0]
_MIN_STEM_VARIANTS = 3


@dataclass(frozen=True)
class TrainingSet:
    """The vocabulary, binary document-term matrix and grades of the sampled documents."""

    terms: Sequence[str]
    features: Features
    grades: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    """One weight per term, and one threshold between each pair of adjacent ``grades``."""

    weights: Mapping[str, float]
    thresholds: Sequence[float]
    grades: Sequence[int]


def _extract_terms(text: str, prefixes: Collection[str] | None = None) -> set[str]:
    """Extract each ``word``, each ``stem*``, and ``stem**`` if many distinct words share the stem.

    If ``prefixes`` is given, only words that start with one of them are considered.
    """
    words = set(_WORD_PATTERN.findall(text.casefold()))
    if prefixes is not None:
        words = {word for word in words if word[:_PREFIX_LENGTH] in prefixes}
    stems = Counter(
        [word[:n] for n in _STEM_LENGTHS for word in words if len(word) >= n]
    )
    words.update([f"{stem}*" for stem in stems])
    words.update(
        [f"{stem}**" for stem, count in stems.items() if count >= _MIN_STEM_VARIANTS]
    )
    return words


def _extract_term_batches(batches: Batches) -> Iterator[Columns]:
    for batch in split_by_bytes(batches, "text"):
        terms = [list(_extract_terms(text)) for text in batch["text"].to_pylist()]
        yield batch["doc_id"], batch["grade"], terms


def _encode_term_indices(batches: Batches, terms: Sequence[str]) -> Iterator[Columns]:
    """Replace the text (the last column) with the indices of the ``terms`` it contains."""
    vocab = {term: i for i, term in enumerate(terms)}
    prefixes = {term[:_PREFIX_LENGTH] for term in terms}
    for batch in split_by_bytes(batches, "text"):
        term_sets = (
            _extract_terms(text, prefixes) for text in batch["text"].to_pylist()
        )
        indices = [
            sorted(vocab[term] for term in doc if term in vocab) for doc in term_sets
        ]
        yield *batch.columns[:-1], indices


def _select_top_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most correlated with the grade, among those in at least two documents.

    If a word and its stems occur in exactly the same documents, only the longest is kept.
    """
    n_docs, grade_total = sample.agg(F.count("*"), zeroifnull(F.sum("grade"))).first()
    term = col("term")
    doc_freq = col("held")
    grade_sum = col("grades")
    score = F.pow(n_docs * grade_sum - grade_total * doc_freq, 2) / (
        doc_freq * (n_docs - doc_freq)
    )
    term_length = length(F.replace(term, lit("*")))
    ranked = (
        map_batches(
            sample,
            _extract_term_batches,
            "doc_id bigint, grade int, terms array<string>",
        )
        .select("doc_id", "grade", explode("terms").alias("term"))
        .groupBy(term)
        .agg(
            F.count("*").alias("held"),
            F.sum("grade").alias("grades"),
            bit_xor(xxhash64("doc_id")).alias("holders"),
        )
        .filter(doc_freq.between(2, n_docs - 1))
        .groupBy(doc_freq, grade_sum, "holders", left(term, lit(_PREFIX_LENGTH)))
        .agg(F.min(struct(-term_length, term))["term"].alias("term"))
        .orderBy(score.desc(), term)
    )
    return sorted(row.term for row in ranked.take(max_terms))


@scratch_scope()
def training_set(
    docs: DataFrame,
    grades: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> TrainingSet:
    """Build features for at most ``max_rows`` labelled documents and ``max_terms`` terms.

    ``grades`` has ``doc_id`` and an integer ``grade``, 0 for non-toxic. Documents are sampled by a
    hash of the id. Rows with a null id or grade are dropped. An id with several grades takes the
    highest, and an id with several texts is deduplicated.
    """
    labels = grades.select("doc_id", col("grade").cast("int")).dropna()
    max_grades = materialize(
        labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    )
    # Sample the smallest hashes. Prefilter to keep the single top-k task small.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = max_grades.filter(
        sample_key * max_grades.count() <= 2 * max_rows + 100
    )
    sampled_labels = materialize(
        candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    )
    sample = materialize(
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(min_by("text", text_hash()).alias("text"))
    )
    terms = _select_top_terms(sample, max_terms)
    encode_terms = partial(_encode_term_indices, terms=terms)
    encoded = map_batches(
        sample, encode_terms, "doc_id bigint, grade int, held array<int>"
    )
    table = encoded.toArrow().sort_by("doc_id")
    indices = table["held"].combine_chunks()
    features = Features(
        indices.value_parent_indices().to_numpy(),
        indices.flatten().to_numpy(),
        (len(indices), len(terms)),
    )
    return TrainingSet(terms, features, table["grade"].to_numpy())


def fit_severity_model(
    training: TrainingSet, penalty: float = PENALTY
) -> SeverityModel:
    """Fit the model. Given a single grade it always predicts that grade; given none, always 0."""
    grades, levels = np.unique(training.grades, return_inverse=True)
    weights, thresholds = fit_cumulative_logit(training.features, levels, penalty)
    term_weights = zip(training.terms, weights.tolist(), strict=True)
    nonzero_weights = {term: weight for term, weight in term_weights if weight}
    return SeverityModel(nonzero_weights, thresholds.tolist(), grades.tolist() or [0])


def derive_severity_grades(
    training: TrainingSet, cutoffs: Sequence[int] = (3, 5)
) -> TrainingSet:
    """Derive severity grades from binary labels: toxic (1) or non-toxic (0).

    A term is abusive if it at least doubles the odds in a model fitted to those labels. A toxic
    document gains one grade for each of the ``cutoffs`` that its abusive term count reaches.
    """
    weights = fit_severity_model(training).weights
    is_abusive = np.array(
        [weights.get(term, 0) >= np.log(2) for term in training.terms], float
    )
    increments = np.searchsorted(
        cutoffs, training.features.row_sums(is_abusive), "right"
    )
    return replace(training, grades=np.where(training.grades > 0, 1 + increments, 0))


def _score_batches(batches: Batches, model: SeverityModel) -> Iterator[Columns]:
    weights = np.array(list(model.weights.values()))
    grades = np.array(model.grades)
    for doc_id, term_indices in _encode_term_indices(batches, list(model.weights)):
        scores = np.array([weights[indices].sum() for indices in term_indices])
        # P(grade >= g) for each grade g; always 1 for the lowest grade.
        tail_probs = np.exp(
            -np.logaddexp(0, [-np.inf, *model.thresholds] - scores[:, None])
        )
        probs = -np.diff(tail_probs, append=0)
        median = grades[np.searchsorted(model.thresholds, scores)]
        yield doc_id, probs @ grades, median, probs @ (grades > 0), median > 0


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``grade``, ``p_toxic`` and ``toxic`` for each row.

    ``grade`` is the median of the predicted distribution (the lower grade in a tie), ``p_toxic`` is
    the probability of a grade above 0, and ``toxic`` is ``grade > 0``. No shuffle is needed.

    Null and empty texts score like any text without known terms; long texts are not truncated. Rows
    are scored independently of their ids. Other columns are ignored; empty input returns no rows.
    """
    return map_batches(
        select_texts(docs),
        partial(_score_batches, model=model),
        "doc_id bigint, expected_severity double, grade int, p_toxic double, toxic boolean",
    )
