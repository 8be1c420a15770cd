"""Test the classifier chain on held-out texts. Abusive words are injected into synthetic prose for these tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from keyloom.llm.chains import (
    PRIOR_LOG_ODDS,
    RIDGE,
    SparseRows,
    discover_sublabels,
    fit_chain,
    predict_chain,
)
from keyloom.llm.tables import read_corpus_table
from keyloom.llm.toxicity import (
    sample_labelled_examples,
    score_toxicity,
    train_toxicity_model,
    drop_toxic_documents,
)
from tests.comparing import as_dict, as_multiset
from tests.llm.texts import edge_case_rows, prose


def sparse(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        *np.nonzero(matrix), np.ones(np.count_nonzero(matrix)), *matrix.shape
    )


def fit_reference_predictor(matrix: np.ndarray, target: np.ndarray, penalty: float):
    """Fit a dense logistic regression by proximal gradient descent and return its prediction function."""
    weights, bias = np.zeros(matrix.shape[1]), PRIOR_LOG_ODDS
    step_size = 1 / (
        np.linalg.norm(np.column_stack([matrix, np.ones(len(matrix))]), 2) ** 2 / 4 + 1
    )

    def predict(rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-bias - rows @ weights))

    for _ in range(12_000):
        errors = predict(matrix) - target
        bias -= step_size * (errors.sum() + bias - PRIOR_LOG_ODDS)
        weights = weights - step_size * (errors @ matrix + RIDGE * weights)
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step_size * penalty, 0
        )
    return predict


def test_chain_matches_dense_reference_implementation():
    rng = np.random.default_rng(9)
    features = rng.random((90, 40)) < 0.1
    labels = np.column_stack(
        [
            features[:, :3].any(axis=1),
            features[:, 2:6].any(axis=1),
            features[:, :6].any(axis=1),
        ]
    )
    labels ^= rng.random(labels.shape) < 0.05

    x_train, x_predict, folds, expected = (
        features * 1.0,
        features * 1.0,
        np.arange(90) % 3,
        [],
    )
    for target in labels.T:
        expected.append(fit_reference_predictor(x_train, target, 0.5)(x_predict))
        by_fold = [
            fit_reference_predictor(x_train[folds != fold], target[folds != fold], 0.5)(
                x_train
            )
            for fold in range(3)
        ]
        out_of_fold = np.choose(folds, by_fold)
        x_train = np.column_stack([x_train, out_of_fold - out_of_fold.mean()])
        x_predict = np.column_stack([x_predict, expected[-1] - out_of_fold.mean()])

    chain = fit_chain(sparse(features), labels, n_folds=3, penalty=0.5)
    actual = [predict_chain(chain, np.flatnonzero(row)) for row in features]
    assert np.transpose(actual) == pytest.approx(np.array(expected), abs=2e-3)


def test_co_occurring_features_form_a_sublabel():
    rng = np.random.default_rng(8)
    topics = np.arange(600) % 4
    features = (rng.random((600, 12)) < 0.6) & (np.arange(12) // 4 == topics[:, None])
    sublabels = discover_sublabels(
        sparse(features), features.any(axis=1), n_kinds=3, penalty=0.5
    )
    expected = [features.any(axis=1) & (topics == topic) for topic in range(3)]
    assert sorted(sublabels.T.tolist()) == sorted(np.array(expected).tolist())


def test_learns_multiple_labels_and_rejection_threshold_is_inclusive(documents, frame):
    def make_text(doc_id: int) -> str:
        return " ".join(
            [
                prose(doc_id, 20),
                *["zorq"] * (doc_id % 2),
                *["blarg"] * (doc_id % 3 == 0),
            ]
        )

    def make_labels(doc_id: int) -> tuple[int, int, int]:
        return doc_id % 2, int(doc_id % 3 == 0), int(doc_id % 2 or doc_id % 3 == 0)

    examples = [(make_text(doc_id), *make_labels(doc_id)) for doc_id in range(180)]
    model = train_toxicity_model(
        frame("text string, insult int, threat int, toxic int", examples)
    )
    docs = documents((doc_id, make_text(doc_id)) for doc_id in range(200, 230))
    scored = score_toxicity(docs, model).collect()
    assert all(
        tuple(map(round, row.probabilities)) == make_labels(row.doc_id)
        for row in scored
    )

    min_score = min(row.score for row in scored)
    assert score_toxicity(docs, model, min_score).filter("NOT rejected").isEmpty()
    assert drop_toxic_documents(docs, model, min_score).isEmpty()


def test_upstream_classifier_that_generalises_gets_high_weight():
    features = np.random.default_rng(10).random((400, 20)) < 0.02
    target = features.any(axis=1)
    first, second = chain = fit_chain(
        sparse(features), np.column_stack([target, target]), n_folds=3, penalty=0.5
    )
    assert (
        second.weights[-1] > 3
        and np.abs(second.weights[:-1]).sum() < np.abs(first.weights).sum() / 4
    )
    assert (
        predict_chain(chain, np.array([3]))[-1] > 0.9
        and predict_chain(chain, np.array([], int))[-1] < 0.1
    )


def test_upstream_classifier_that_overfits_gets_low_weight_out_of_fold():
    target = np.random.default_rng(11).random(150) < 0.5
    _, second = fit_chain(
        sparse(np.eye(150)), np.column_stack([target, target]), n_folds=3, penalty=0.05
    )
    assert second.weights[-1] < 1


def test_learns_stems_and_bigrams_despite_many_duplicate_examples(documents, frame):
    rng = random.Random(12)

    def make_text(doc_id: int) -> str:
        phrase = [
            "idiot",
            f"zorq{rng.choice('abcdefghij')}{doc_id}",
            "shut up",
            "up shut",
            "shut",
            "up",
        ][doc_id % 6]
        return f"{prose(doc_id, 30)} {phrase} {prose(doc_id + 1000, 5)}"

    train_rows = [(make_text(doc_id), int(doc_id % 6 < 3)) for doc_id in range(240)]
    duplicates = [(prose(2000, 900) + " idiot", 1)] * 200
    examples = frame(
        "text string, toxic int", [*train_rows, *duplicates, (None, 0), ("", None)]
    )
    model = train_toxicity_model(examples)
    assert model.categories == ("kind_1", "kind_2", "kind_3", "toxic")

    held_out_rows = [(doc_id, make_text(doc_id)) for doc_id in range(300, 360)]
    clean_rows = [*(row for row in held_out_rows if row[0] % 6 >= 3), *edge_case_rows()]
    docs = documents(
        [*held_out_rows, (366, prose(366, 20_000) + " Idiot!"), *edge_case_rows()]
    )
    assert as_multiset(drop_toxic_documents(docs, model)) == as_multiset(
        documents(clean_rows)
    )
    scored = score_toxicity(docs, model)
    assert as_multiset(scored.filter("NOT rejected").select("doc_id")) == Counter(
        (doc_id,) for doc_id, _ in clean_rows
    )
    rows = scored.collect()
    phrase_indices = [
        sorted({row.doc_id % 6 for row in rows if row.probabilities[sublabel] > 0.5})
        for sublabel in range(3)
    ]
    assert sorted(phrase_indices) == [[0], [1], [2]]


def test_labelled_sample_is_capped_and_cleaned(documents, frame):
    docs = documents((doc_id, str(doc_id)) for doc_id in range(50))
    labels = frame(
        "doc_id bigint, toxic int",
        [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (99, 1)],
    )
    assert as_dict(sample_labelled_examples(docs, labels)) == {"1": 1, "3": 0}
    assert (
        sample_labelled_examples(
            docs, docs.selectExpr("doc_id", "0 AS toxic"), max_examples=7
        ).count()
        == 7
    )


def test_empty_training_set_rejects_nothing(documents, frame):
    model = train_toxicity_model(frame("text string, toxic int", []))
    assert as_dict(
        score_toxicity(documents([(1, "idiot")]), model).select("doc_id", "rejected")
    ) == {1: False}


def test_held_out_false_positive_rate_and_recall(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    model = train_toxicity_model(
        sample_labelled_examples(docs, labels.filter(~is_held_out).drop("quality"))
    )
    scored = score_toxicity(docs.filter(is_held_out), model).join(labels, "doc_id")
    rejection_rates = as_dict(
        scored.groupBy("toxic").agg(avg(col("rejected").cast("int")))
    )
    assert rejection_rates[0] < 0.02 and rejection_rates[1] > 0.6
