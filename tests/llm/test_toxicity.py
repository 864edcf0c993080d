"""Test that the ordinal model recovers known parameters and grades held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from fareweather.llm import toxicity
from fareweather.llm.corpus import read_table
from fareweather.llm.ordinal import Features, fit_cumulative_logit
from fareweather.sources.literals import literal_table
from tests.llm.samples import EDGE_CASE_ROWS, counted, make_documents, generate_text

# Synthetic words that stand in for real insults.
INSULTS = ["grobnik", "Snarfle", "dölt", "wazzock"]
GRADES_SCHEMA = "doc_id bigint, grade int"


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5, 0.0, 3.0])
    thresholds = np.array([-0.5, 1.0, 3.0])
    feature_matrix = rng.random((30_000, 5)) < 0.3
    labels = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    features = Features(*np.nonzero(feature_matrix), feature_matrix.shape)
    fitted_params = np.concatenate(fit_cumulative_logit(features, labels, penalty=0.1))
    assert fitted_params == pytest.approx([*weights, *thresholds], abs=0.08)
    assert not fit_cumulative_logit(features, labels, penalty=1e6)[0].any()


def test_held_out_documents_are_graded_by_insult_count(spark):
    rng = random.Random(0)
    rows = [
        (n, f"{generate_text(n, 30)} {', '.join(rng.sample(INSULTS, n % 4))}!")
        for n in range(600)
    ]
    docs = make_documents(spark, [*rows, *EDGE_CASE_ROWS])
    labels = [(n, n % 4) for n in range(400)]
    labels += [(3, 0), (4, None), (None, 3), (9001, 0), (9006, 0)]
    training_data = toxicity.training_set(
        docs, literal_table(spark, labels, GRADES_SCHEMA), 300, 50
    )
    assert training_data.features.shape == (300, 50)
    model = toxicity.fit_severity_model(training_data)
    assert model.grades == [0, 1, 2, 3] and model.thresholds == sorted(model.thresholds)

    predictions = toxicity.score_severity(docs, model).collect()
    held_out = [row for row in predictions if row.doc_id in range(400, 600)]
    assert np.mean([row.grade == row.doc_id % 4 for row in held_out]) > 0.97
    assert (
        np.mean([abs(row.expected_severity - row.doc_id % 4) for row in held_out]) < 0.1
    )
    edge_cases = [
        (row.doc_id, row.toxic) for row in predictions if row.doc_id not in range(600)
    ]
    assert counted(edge_cases) == counted(
        (doc_id, False) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_scores_are_computed_from_weights_and_thresholds(spark):
    model = toxicity.SeverityModel({"dölt": np.log(3)}, [0.0, np.log(9)], [0, 1, 4])
    docs = make_documents(spark, [(1, None), (2, "Dölt, DÖLT!")])
    non_toxic_row, toxic_row = sorted(toxicity.score_severity(docs, model).collect())
    assert non_toxic_row == pytest.approx((1, 0.5 + 3 * 0.1, 0, 0.5, False))
    assert toxic_row == pytest.approx((2, 0.75 + 3 * 0.25, 1, 0.75, True))


@pytest.mark.parametrize(("labelled", "grade"), [([], 0), ([(9006, 2), (9007, 2)], 2)])
def test_prediction_is_constant_with_fewer_than_two_grades(spark, labelled, grade):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    grades = literal_table(spark, labelled, GRADES_SCHEMA)
    model = toxicity.fit_severity_model(toxicity.training_set(docs, grades))
    actual = counted(toxicity.score_severity(docs, model), "expected_severity", "grade")
    assert actual == {(grade, grade): len(EDGE_CASE_ROWS)}


def test_grades_derived_from_binary_labels_predict_held_out_labels(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    labels = read_table(spark, large_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    is_held_out = col("doc_id") % 4 == 0
    training_data = toxicity.derive_severity_grades(
        toxicity.training_set(docs, labels.filter(~is_held_out))
    )
    assert set(training_data.grades) == {0, 1, 2, 3}
    predictions_df = toxicity.score_severity(
        docs.filter(is_held_out), toxicity.fit_severity_model(training_data)
    )
    confusion = counted(
        predictions_df.drop("grade").join(labels, "doc_id"), "grade", "toxic"
    )
    # About 5% of documents labeled toxic contain no word that indicates toxicity.
    assert (
        confusion[1, False] <= 0.15 * confusion[1, True]
        and confusion[0, True] <= 0.01 * confusion[0, False]
    )
