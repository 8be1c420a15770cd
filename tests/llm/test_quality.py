"""Test the quality classifier against the regularised discriminant analysis formula and held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pytest

from keyloom.llm.jobs import quality_scores
from keyloom.llm.quality import (
    STATISTICS,
    score_quality,
    statistics,
    train_quality_model,
)
from keyloom.llm.tables import SCHEMAS, read_corpus_table
from tests.comparing import as_dict, values
from tests.llm.texts import edge_case_rows, prose


def test_scores_match_regularised_gaussian_posteriors(frame):
    rng = np.random.default_rng(3)
    labels = np.arange(90) % 3 // 2
    features = (
        rng.normal(size=(90, len(STATISTICS))) * (1 + labels[:, None] / 4)
        + labels[:, None] / 5
    )
    class_covariances = [
        np.cov(features[labels == label].T, bias=True) for label in (0, 1)
    ]
    densities = []
    for label, prior in enumerate([61 / 92, 31 / 92]):
        blended = (
            0.7 * class_covariances[label]
            + 0.3 * (2 * class_covariances[0] + class_covariances[1]) / 3
        )
        covariance = 0.8 * blended + np.diag(0.2 * blended.diagonal() + 1e-4)
        centred = features - features[labels == label].mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )

    df = frame(
        "id int, statistics array<double>, quality int",
        zip(range(90), features.tolist(), labels.tolist()),
    )
    scores = as_dict(
        df.select("id", train_quality_model(df, pooling=0.3, shrinkage=0.2).score())
    )
    assert [scores[row] for row in range(90)] == pytest.approx(
        densities[1] / sum(densities), rel=1e-6
    )


def test_held_out_samples_are_classified_accurately(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    held_out = (
        quality_scores(spark, sample_dir).filter("held_out").join(labels, "doc_id")
    )
    positive_rates = as_dict(held_out.groupBy("quality").avg("predicted"))
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.95


def test_scores_stay_in_range_for_edge_case_rows_and_labels(documents, frame):
    # The low-quality texts are deliberately corrupted.
    rows = [
        (key, prose(key) if key % 2 else prose(key).upper().replace(" ", "!! "))
        for key in range(40)
    ]
    labels = frame(
        "doc_id bigint, quality int",
        [*((key, key % 2) for key in range(30)), (1, 1), (None, 0), (2, None)],
    )
    scored = score_quality(documents([*rows, *edge_case_rows()]), labels).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in [*rows, *edge_case_rows()]
    )
    assert all(0 <= row.score <= 1 for row in scored)
    scores = dict(scored)
    assert [round(scores[key]) for key in range(30, 40)] == [0, 1] * 5 and scores[
        -1
    ] == scores[-2]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    documents, frame, labels, score
):
    scored = score_quality(
        documents([(1, "a b"), (2, None)]), frame("doc_id bigint, quality int", labels)
    )
    assert values(scored.select("score")) == pytest.approx([score] * 2)


def test_statistics_match_hand_computed_values(documents):
    text = "to be to be\nOR OR, never! never!"
    sizes = [8, 25 / 8, 8 / 2, 32 / len(zlib.compress(text.encode(), 1))]
    fractions = [2 / 8, 6 / 8, 5 / 8, 1 / 8, 1 / 8, 2 / 32, 1 / 32]
    actual = as_dict(documents([(1, text), (2, " \n")]).select("doc_id", statistics()))
    assert actual[1] == pytest.approx(
        [*np.log1p(sizes), *np.arcsin(np.sqrt(fractions))]
    ) and not any(actual[2])


def test_training_ignores_held_out_labels_and_counts_both_conflicting_labels(
    spark, frame, tmp_path
):
    held_out_id = next(
        key for key in range(99) if zlib.crc32(str(key).encode()) % 4 == 2
    )
    train_id = next(key for key in range(99) if zlib.crc32(str(key).encode()) % 4 != 2)
    tables = {
        "documents": [
            (key, prose(seed), None, None, None)
            for seed, key in enumerate([held_out_id, train_id, None])
        ],
        "labels": [
            (held_out_id, 1, None),
            (train_id, 0, None),
            (train_id, 1, None),
            (None, 1, None),
        ],
    }
    for name, rows in tables.items():
        frame(SCHEMAS[name], rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    scored = as_dict(
        quality_scores(spark, str(tmp_path)).select("doc_id", "held_out", "score")
    )
    assert scored == {
        held_out_id: (True, 0.5),
        train_id: (False, 0.5),
        None: (None, 0.5),
    }
