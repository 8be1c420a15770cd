"""Classifier chains of sparse logistic regressions (Read, Pfahringer, Holmes and Frank, 2011).

Each classifier predicts one label from the features and the probabilities of the preceding labels. It is trained on
out-of-fold probabilities, so they are as noisy as the ones it sees at inference time.
"""

from typing import NamedTuple

import numpy as np

# Prior for the bias: a label is assumed to be rare unless the training data shows otherwise.
PRIOR_LOG_ODDS = -3.0
RIDGE = 0.01

_GRADIENT_TOLERANCE = 1e-4
_INITIAL_ACTIVE_SET_SIZE = 16


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the ``rows``, ``columns`` and ``values`` of its non-zero entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int
    n_columns: int

    def with_column(self, values: np.ndarray) -> "SparseRows":
        """Return a copy of the matrix with one column appended."""
        new_entries = (
            np.arange(self.n_rows),
            np.full(self.n_rows, self.n_columns),
            values,
        )
        return SparseRows(
            *map(np.append, self[:3], new_entries), self.n_rows, self.n_columns + 1
        )

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns, which must be in ascending order, as a dense matrix."""
        matrix = np.zeros((self.n_rows, len(columns)))
        mask = np.isin(self.columns, columns)
        matrix[self.rows[mask], np.searchsorted(columns, self.columns[mask])] = (
            self.values[mask]
        )
        return matrix


class ChainClassifier(NamedTuple):
    """A linear model whose trailing weights apply to the probabilities from earlier classifiers in the chain."""

    weights: np.ndarray
    bias: float


def fit_chain(
    features: SparseRows, labels: np.ndarray, n_folds: int, penalty: float
) -> list[ChainClassifier]:
    """Fit one classifier per binary column of ``labels``. ``penalty`` is the L1 regularisation strength."""
    folds = np.arange(features.n_rows) % n_folds
    classifiers, means = [], []
    for target in labels.T:
        weights, bias = _fit_classifier(features, target, folds >= 0, penalty)
        classifiers.append(
            ChainClassifier(
                weights, bias - weights[len(weights) - len(means) :] @ means
            )
        )
        if len(classifiers) == labels.shape[1]:
            break
        out_of_fold = np.empty(features.n_rows)
        for fold in range(n_folds):
            fold_model = _fit_classifier(features, target, folds != fold, penalty)
            margins = np.bincount(
                features.rows,
                features.values * fold_model.weights[features.columns],
                features.n_rows,
            )
            out_of_fold[folds == fold] = _sigmoid(
                fold_model.bias + margins[folds == fold]
            )

        # Mean-centre the probabilities, or an uninformative one would act as a second bias term.
        means.append(out_of_fold.sum() / max(features.n_rows, 1))
        features = features.with_column(out_of_fold - means[-1])
    return classifiers


def predict_chain(
    classifiers: list[ChainClassifier], active_features: np.ndarray
) -> list[float]:
    """Predict each label's probability for a row whose ``active_features`` are 1 and whose other features are 0."""
    probabilities: list[float] = []
    for weights, bias in classifiers:
        chain_margin = weights[len(weights) - len(probabilities) :] @ probabilities
        probabilities.append(
            float(_sigmoid(bias + weights[active_features].sum() + chain_margin))
        )
    return probabilities


def discover_sublabels(
    features: SparseRows, target: np.ndarray, n_kinds: int, penalty: float
) -> np.ndarray:
    """Split a label into ``n_kinds`` sublabel columns by clustering its positively weighted features.

    Features are compared by cosine similarity over the positive rows. Each centre is the feature with the highest
    frequency weighted by distance from the previous centres, and the rest are assigned to their nearest centre. A
    positive row gets every sublabel for which it has a feature. With too few features, the last sublabels stay empty.
    """
    is_positive = target == 1
    sublabels = np.zeros((features.n_rows, n_kinds), int)
    positive_features = np.flatnonzero(
        _fit_classifier(
            features, target, np.ones(features.n_rows, bool), penalty
        ).weights
        > 0
    )
    if len(positive_features):
        occurrences = features.dense(positive_features)[is_positive]
        frequencies = occurrences.sum(axis=0)
        similarity = (
            occurrences.T @ occurrences / np.sqrt(np.outer(frequencies, frequencies))
        )
        centres = []
        for _ in range(n_kinds):
            centres.append(
                (
                    frequencies * (1 - similarity[centres].max(axis=0, initial=0))
                ).argmax()
            )
        sublabels[is_positive] = (
            occurrences @ np.eye(n_kinds)[similarity[centres].argmax(axis=0)] > 0
        )
    return sublabels


def _fit_classifier(
    features: SparseRows, target: np.ndarray, train_mask: np.ndarray, penalty: float
) -> ChainClassifier:
    """Minimise the training rows' logistic loss with an L1 penalty, a small L2 penalty and a prior on the bias.

    Most weights stay 0, so this uses an active-set method: the features with the largest pseudo-gradients are added
    until every feature, active or not, is within tolerance. Rows that are identical on the active set are deduplicated
    and weighted by their count.
    """
    rows, columns, values, n_rows, n_columns = features = features.with_column(
        np.ones(features.n_rows)
    )
    is_bias = np.arange(n_columns) == n_columns - 1
    weights = np.zeros(n_columns)
    lasso = np.where(is_bias, 0, penalty)
    ridge = np.where(is_bias, 1, RIDGE)
    while True:
        errors = train_mask * (
            _sigmoid(
                PRIOR_LOG_ODDS + np.bincount(rows, values * weights[columns], n_rows)
            )
            - target
        )
        gradient = (
            np.bincount(columns, values * errors[rows], n_columns) + ridge * weights
        )
        violations = np.abs(_pseudo_gradient(gradient, weights, lasso))
        if violations.max() <= 2 * _GRADIENT_TOLERANCE:
            return ChainClassifier(weights[:-1], float(PRIOR_LOG_ODDS + weights[-1]))
        candidates = np.argsort(-violations, kind="stable")[
            : _INITIAL_ACTIVE_SET_SIZE + np.count_nonzero(weights)
        ]
        active_set = np.union1d(
            np.flatnonzero(is_bias | (weights != 0)),
            candidates[violations[candidates] > 0],
        )
        samples = np.column_stack([features.dense(active_set), target])[train_mask]
        _, unique_indices, counts = np.unique(
            samples.view(f"V{samples[0].nbytes}"), return_index=True, return_counts=True
        )
        loss = _LogisticLoss(
            samples[unique_indices, :-1],
            samples[unique_indices, -1],
            counts,
            lasso[active_set],
            ridge[active_set],
        )
        weights[active_set] = loss.minimise(weights[active_set])


class _LogisticLoss(NamedTuple):
    """The regularised logistic loss of a dense ``matrix``, with ``counts`` as sample weights."""

    matrix: np.ndarray
    target: np.ndarray
    counts: np.ndarray
    lasso: np.ndarray
    ridge: np.ndarray

    def at(self, weights: np.ndarray) -> float:
        margins = PRIOR_LOG_ODDS + self.matrix @ weights
        log_loss = self.counts @ (np.logaddexp(0, margins) - self.target * margins)
        return log_loss + self.lasso @ np.abs(weights) + self.ridge @ weights**2 / 2

    def minimise(self, weights: np.ndarray) -> np.ndarray:
        """Minimise the loss with orthant-wise Newton steps: a weight that would change sign is clipped to 0."""
        while True:
            predicted = _sigmoid(PRIOR_LOG_ODDS + self.matrix @ weights)
            gradient = (
                self.counts * (predicted - self.target)
            ) @ self.matrix + self.ridge * weights
            pseudo_grad = _pseudo_gradient(gradient, weights, self.lasso)
            if np.abs(pseudo_grad).max() <= _GRADIENT_TOLERANCE:
                return weights
            hessian = self.matrix.T * (
                self.counts * predicted * (1 - predicted)
            ) @ self.matrix + np.diag(self.ridge)
            signs = np.sign(np.where(weights == 0, -pseudo_grad, weights))
            while True:
                direction = np.zeros_like(weights)
                is_free = signs != 0
                direction[is_free] = -np.linalg.solve(
                    hessian[np.ix_(is_free, is_free)], pseudo_grad[is_free]
                )
                if not (
                    leaves_orthant := (weights == 0) & (direction * signs < 0)
                ).any():
                    break
                signs[leaves_orthant] = 0
            weights = self._moved(weights, direction, signs, pseudo_grad)

    def _moved(
        self,
        weights: np.ndarray,
        direction: np.ndarray,
        signs: np.ndarray,
        pseudo_grad: np.ndarray,
    ) -> np.ndarray:
        """Run a backtracking line search by halving, also trying the step size at which the first weight reaches 0."""
        is_shrinking = direction * signs < 0
        initial_loss = self.at(weights)
        step_size = 1.0
        first_zero_step = (-weights[is_shrinking] / direction[is_shrinking]).min(
            initial=np.inf
        ) * (1 + 1e-9)
        while True:
            new_weights = signs * np.maximum(
                signs * (weights + step_size * direction), 0
            )
            if (
                self.at(new_weights)
                <= initial_loss * (1 + 1e-12)
                + min(pseudo_grad @ (new_weights - weights), 0) / 100
            ):
                return new_weights
            step_size = (
                max(step_size / 2, first_zero_step)
                if step_size > first_zero_step
                else step_size / 2
            )


def _pseudo_gradient(
    gradient: np.ndarray, weights: np.ndarray, lasso: np.ndarray
) -> np.ndarray:
    """Add the L1 term to the gradient. At a zero weight, use the one-sided derivative that descends, or 0 if none."""
    return gradient + np.where(
        weights == 0, -np.clip(gradient, -lasso, lasso), lasso * np.sign(weights)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
