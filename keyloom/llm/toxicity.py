"""Toxicity scoring for documents using a classifier chain.

Features are hashed word unigrams, word prefixes and bigrams. Spark takes a bounded sample of labelled texts and selects
the features associated with toxicity. The resulting sparse matrix is collected to the driver to fit the regularised
chain in :mod:`keyloom.llm.chains`, which narrows the features further. Scoring requires no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count_if,
    element_at,
    explode,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from keyloom.llm.batches import map_text_bytes
from keyloom.llm.chains import (
    ChainClassifier,
    SparseRows,
    discover_sublabels,
    fit_chain,
    predict_chain,
)
from keyloom.llm.documents import all_matches, shingles, text_or_empty
from keyloom.operators.ranking import ascending, top_k
from keyloom.plans.lineage import Snapshot, snapshot_scope

MAX_EXAMPLES = 10_000
THRESHOLD = 0.5

# Minimum ratio of a feature's frequency in toxic texts to its frequency in non-toxic texts.
_MIN_LIFT = 3

_WORD = re.compile(r"\w+")
_SHORTEST_STEM, _LONGEST_STEM = 3, 8
_MULTIPLIERS = np.random.SeedSequence(0).generate_state(
    _LONGEST_STEM, np.uint64
) | np.uint64(1)


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain with one classifier per category, over the sorted feature hashes in ``vocabulary``.

    The last category is the overall toxicity label.
    """

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: list[ChainClassifier]

    def probabilities(self) -> Column:
        """Return a struct of per-category probabilities for the ``text`` column."""
        vocabulary = self.vocabulary
        classifiers = self.links

        def predict_toxicity(text: bytes) -> tuple[float, ...]:
            return tuple(
                predict_chain(classifiers, _vocabulary_indices(text, vocabulary))
            )

        return map_text_bytes(
            predict_toxicity, ", ".join(f"`{name}` double" for name in self.categories)
        )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the ``text`` and labels of at most ``max_examples`` documents, sampled by ``doc_id`` hash.

    Rows of ``labels`` that contain a null are dropped. If a document has conflicting labels, 1 takes precedence over 0.
    """
    label_cols = labels.drop("doc_id").columns
    merged_df = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in label_cols))
    )
    sampled_df = top_k(
        merged_df.withColumn("_draw", xxhash64("doc_id")),
        ascending("_draw"),
        max_examples,
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .select("text", *label_cols)
    )


def train_toxicity_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_clusters: int = 3,
    n_folds: int = 3,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Fit a classifier chain on ``text``, using all other columns, in order, as binary labels.

    The last label is overall toxicity. If it is the only label, ``n_clusters`` subcategories (``kind_1``, ``kind_2``,
    ...) are derived by clustering the toxic examples and placed before it in the chain.

    Exact and near-duplicates are removed, then at most ``max_examples`` examples are sampled. No other limit applies:
    every feature associated with toxicity is used, and each classifier is trained to convergence. Rows with a null
    label are dropped. A category with no positive examples gets a low probability for every text, as do all categories
    if the training set is empty.
    """
    if n_folds < 2:
        raise ValueError("predictions out of fold need two folds")
    categories = tuple(examples.drop("text").columns)
    with snapshot_scope():
        sample = _deduplicate_and_sample(examples, categories, max_examples)
        vocabulary = _select_discriminative_features(sample)

        def get_feature_indices(text: bytes) -> np.ndarray:
            return _vocabulary_indices(text, vocabulary)

        feature_indices = map_text_bytes(get_feature_indices, "array<bigint>").alias(
            "present"
        )
        table = (
            sample.rows.select("draw", "labels", feature_indices)
            .toArrow()
            .sort_by("draw")
        )

    row_idx, col_idx = (
        func(table["present"]).to_numpy()
        for func in (pc.list_parent_indices, pc.list_flatten)
    )
    features = SparseRows(
        row_idx, col_idx, np.ones(len(row_idx)), len(table), len(vocabulary)
    )
    labels = pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(categories))
    if len(categories) == 1 and n_clusters:
        labels = np.column_stack(
            [discover_sublabels(features, labels[:, 0], n_clusters, penalty), labels]
        )
        categories = (
            *(f"kind_{index + 1}" for index in range(n_clusters)),
            *categories,
        )

    classifiers = fit_chain(features, labels, n_folds, penalty)
    unused_idx = np.flatnonzero(
        ~np.any([clf.weights[: len(vocabulary)] for clf in classifiers], axis=0)
    )
    classifiers = [
        ChainClassifier(np.delete(weights, unused_idx), bias)
        for weights, bias in classifiers
    ]
    return ToxicityModel(categories, np.delete(vocabulary, unused_idx), classifiers)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's ``doc_id``, ``score``, ``rejected`` flag and per-category ``probabilities``.

    The score is the probability of the last category, and documents scoring at or above ``threshold`` are rejected.
    There is one output row per input row, including duplicates and rows with a null ``doc_id``, so empty input gives
    empty output. Other columns are ignored. Null or empty text has no features, so its score depends only on the bias
    terms. Long texts are not truncated.
    """
    score = col("probabilities")[model.categories[-1]]
    scored_df = docs.select("doc_id", model.probabilities().alias("probabilities"))
    return scored_df.select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("rejected"),
        "probabilities",
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` would reject, preserving all columns."""
    return docs.filter(model.probabilities()[model.categories[-1]] < threshold)


def _deduplicate_and_sample(
    examples: DataFrame, categories: Sequence[str], max_examples: int
) -> Snapshot:
    """Deduplicate examples by MinHash and labels, then sample at most ``max_examples``.

    Near-duplicates usually share their minimum shingle hash. Keeping them would make all their words look predictive.
    """
    labels = array(*(col(name).cast("int") for name in categories)).alias("labels")
    min_hash = array_min(
        transform(shingles("words", 5), lambda shingle: xxhash64(shingle))
    )
    deduplicated_df = (
        examples.dropna(subset=list(categories))
        .select(
            text_or_empty().alias("text"),
            labels,
            all_matches(text_or_empty(), r"\S+").alias("words"),
        )
        .groupBy(xxhash64(min_hash, "labels").alias("draw"), "labels")
        .agg(F.min("text").alias("text"))
    )
    candidates_df = Snapshot(deduplicated_df).rows
    sampled_keys = top_k(candidates_df.select("draw"), ascending("draw"), max_examples)
    return Snapshot(
        candidates_df.join(broadcast(sampled_keys), "draw", "left_semi"),
        n_toxic=count_if(_is_toxic()),
    )


def _select_discriminative_features(sample: Snapshot) -> np.ndarray:
    """Return the features that occur in at least two toxic examples and have a lift of at least ``_MIN_LIFT``.

    Candidates are collected from the toxic examples first, which avoids shuffling the much larger set of features that
    occur only in non-toxic examples.
    """
    n_toxic = sample.measures["n_toxic"]
    toxic_features_df = sample.rows.filter(_is_toxic()).select(
        explode(map_text_bytes(_features, "array<bigint>")).alias("feature")
    )
    candidates = _collect_features(
        toxic_features_df.groupBy("feature").count().filter("count > 1")
    )

    def match_candidates(text: bytes) -> np.ndarray:
        return candidates[_vocabulary_indices(text, candidates)]

    has_min_lift = (
        count_if(_is_toxic()) * (sample.count - n_toxic)
        >= count_if(~_is_toxic()) * n_toxic * _MIN_LIFT
    )
    matches = sample.rows.select(
        "labels",
        explode(map_text_bytes(match_candidates, "array<bigint>")).alias("feature"),
    )
    return _collect_features(
        matches.groupBy("feature").agg(has_min_lift.alias("points")).filter("points")
    )


def _is_toxic() -> Column:
    return element_at("labels", -1) == 1


def _collect_features(features_df: DataFrame) -> np.ndarray:
    return np.sort(features_df.select("feature").toArrow()["feature"].to_numpy())


def _features(text: bytes) -> np.ndarray:
    """Return the sorted, distinct hashes of the text's unigrams, word prefixes and bigrams."""
    words = _WORD.findall(text.decode(errors="replace").lower())
    hashes = np.fromiter(
        map(xxh64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    chars = (
        np.array(list(set(words)), f"U{_LONGEST_STEM}")
        .view(np.uint32)
        .reshape(-1, _LONGEST_STEM)
    )
    prefixes = np.cumsum(chars * _MULTIPLIERS, axis=1)[:, _SHORTEST_STEM - 1 :][
        chars[:, _SHORTEST_STEM - 1 :] > 0
    ]
    features = np.sort(
        np.concatenate(
            [hashes, prefixes, hashes[:-1] * _MULTIPLIERS[0] + hashes[1:]]
        ).view(np.int64)
    )
    return features[np.diff(features, prepend=~features[:1]) != 0]


def _vocabulary_indices(text: bytes, vocabulary: np.ndarray) -> np.ndarray:
    """Return the vocabulary indices of the text's features, skipping out-of-vocabulary features."""
    features = _features(text)
    indices = np.searchsorted(vocabulary, features)
    indices = indices[indices < len(vocabulary)]
    return indices[vocabulary[indices] == features[: len(indices)]]
