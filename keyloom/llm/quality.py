"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each text is reduced to a few language-independent statistics, transformed to be approximately normal. Spark
aggregates their moments over all labelled rows. Each class is modelled as a Gaussian whose covariance is shrunk
first towards the pooled covariance and then towards its own diagonal. The score is the posterior probability of the
good class, computed from the difference between the two log-densities.
"""

import math
import re
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, exp, expr

from keyloom.llm.batches import map_text_bytes
from keyloom.operators.joins import lookup_join
from keyloom.plans.lineage import Snapshot

STATISTICS = (
    "word_count",
    "word_length",
    "line_length",
    "compression_ratio",
    "capitalised_words",
    "short_words",
    "distinct_words",
    "stuttered_words",
    "repeated_word_pairs",
    "symbols",
    "sentence_marks",
)

_PUNCTUATION = ".,;:。、，"
_SYMBOL = re.compile(rf"""[^\w\s{_PUNCTUATION}'"()-]""")

# Keeps the covariance invertible when a statistic is constant within a class.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassGaussian:
    """Gaussian model of one class: its prior, and the mean and covariance of its statistics."""

    prior: float
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        """The cached lower-triangular Cholesky factor of the covariance."""
        return np.linalg.cholesky(self.covariance)

    def log_density(self, statistics_col: str) -> Column:
        """Return ``log(prior * density)``, up to an additive constant, for an array column of statistics.

        The inverse Cholesky factor whitens the statistics, so their sum of squares is the squared Mahalanobis distance.
        """
        centred = [
            f"({statistics_col}[{index}] - {mean!r}D)"
            for index, mean in enumerate(self.mean.tolist())
        ]
        whitened = (
            " + ".join(
                f"{weight!r}D * {value}"
                for weight, value in zip(weights[: row + 1], centred)
            )
            for row, weights in enumerate(np.linalg.inv(self.cholesky).tolist())
        )
        squared_distance = expr(" + ".join(f"power({value}, 2)" for value in whitened))
        return (
            math.log(self.prior)
            - float(np.log(self.cholesky.diagonal()).sum())
            - squared_distance / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted binary quality classifier with one Gaussian per class."""

    poor: ClassGaussian
    good: ClassGaussian

    def score(self, statistics_col: str = "statistics") -> Column:
        """Return the posterior probability, from 0 to 1, that a document belongs to the good class."""
        return 1 / (
            1
            + exp(
                self.poor.log_density(statistics_col)
                - self.good.log_density(statistics_col)
            )
        )


def score_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.05
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` of 0 or 1) and return each document's ``doc_id`` and ``score``.

    Features come from the text only. Null and other label values are ignored, duplicate labels count once, and a
    document with conflicting labels is an example of both classes. With no labels every score is 0.5; if only one
    class is labelled, every score is the smoothed prior of the good class.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``; empty input gives empty output.
    Other columns are ignored. Null text is treated as empty, with all statistics 0. Long texts are not truncated.
    """
    features_df = Snapshot(docs.select("doc_id", statistics().alias("statistics"))).rows
    training_df = lookup_join(
        features_df, labels.select("doc_id", "quality").distinct(), "doc_id"
    )
    return features_df.select(
        "doc_id",
        train_quality_model(training_df, pooling, shrinkage).score().alias("score"),
    )


def statistics() -> Column:
    """Compute the :data:`STATISTICS` of the ``text`` column as an array column."""
    return map_text_bytes(_measure, "array<double>")


def train_quality_model(
    training_df: DataFrame, pooling: float = 0.1, shrinkage: float = 0.05
) -> QualityModel:
    """Fit the model on the ``statistics`` and ``quality`` columns, collecting only one row of moments per class.

    ``pooling`` is the weight of the pooled covariance in each class covariance; ``shrinkage`` is the diagonal's weight.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage are shares, from 0 to 1")
    features = [f"statistics[{index}]" for index in range(len(STATISTICS))]
    mean_exprs = ", ".join(f"avg({feature})" for feature in features)
    products = ", ".join(
        f"avg({min(x, y)} * {max(x, y)})" for x in features for y in features
    )
    moments_df = (
        training_df.filter("quality IN (0, 1)")
        .groupBy("quality")
        .agg(
            count("*").alias("n"),
            expr(f"array({mean_exprs}) AS mean"),
            expr(f"array({products}) AS products"),
        )
    )
    class_moments = {row.quality: row for row in moments_df.collect()}
    counts = np.array(
        [class_moments[label].n if label in class_moments else 0 for label in (0, 1)]
    )
    priors = (counts + 1) / (counts.sum() + 2)
    identity = np.eye(len(features))
    if not counts.all():
        return QualityModel(
            *(
                ClassGaussian(prior, np.zeros(len(features)), identity)
                for prior in priors
            )
        )

    means, products = (
        np.array([class_moments[label][name] for label in (0, 1)])
        for name in ("mean", "products")
    )
    class_covs = (
        products.reshape(2, *identity.shape) - means[:, :, None] * means[:, None, :]
    )
    blended_covs = (1 - pooling) * class_covs + pooling * np.average(
        class_covs, axis=0, weights=counts
    )
    shrunk_covs = (1 - shrinkage) * blended_covs + (
        shrinkage * blended_covs + _MIN_VARIANCE
    ) * identity
    return QualityModel(*map(ClassGaussian, priors, means, shrunk_covs))


def _measure(data: bytes) -> list[float]:
    """Compute one text's statistics, stabilising variance with log1p for sizes and arcsine-sqrt for proportions."""
    text = data.decode(errors="replace")
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    sizes = (
        len(words),
        lengths.mean(),
        len(words) / (text.count("\n") + 1),
        len(data) / len(zlib.compress(data, 1)),
    )
    proportions = (
        sum(map(str.isupper, words)) / len(words),
        (lengths <= 3).mean(),
        len(set(words)) / len(words),
        sum(map(str.__eq__, words, words[1:])) / len(words),
        (len(words) - 1 - len(set(zip(words, words[1:])))) / len(words),
        len(_SYMBOL.findall(text)) / len(text),
        sum(map(text.count, _PUNCTUATION)) / len(text),
    )
    return [
        *map(math.log1p, sizes),
        *(math.asin(math.sqrt(proportion)) for proportion in proportions),
    ]
