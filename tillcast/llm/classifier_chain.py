"""A classifier chain of sparse logistic regression models (Read et al., 2011), fitted on an in-memory sample.

Each model takes the text features and the probabilities predicted by the preceding models. Training uses
out-of-fold probabilities, so later models weight them according to their reliability on unseen texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_LASSO, _RIDGE = 0.2, 0.01
_MAX_SWEEPS, _MAX_STEP, _TOLERANCE = 50, 2.0, 0.01


@dataclass(frozen=True)
class SparseFeatures:
    """A binary matrix of ``height`` texts by ``width`` features in coordinate (COO) format, sorted by feature."""

    rows: np.ndarray
    features: np.ndarray
    height: int
    width: int


@dataclass(frozen=True)
class CategoryModel:
    """A logistic model for one category, with weights for text features and preceding categories' probabilities."""

    weights: np.ndarray
    earlier_weights: np.ndarray
    intercept: float

    def predict(self, matrix: SparseFeatures, prev_probs: np.ndarray) -> np.ndarray:
        """Predict this category's probability for each text."""
        feature_scores = np.bincount(
            matrix.rows, self.weights[matrix.features], matrix.height
        )
        return _sigmoid(
            feature_scores + prev_probs @ self.earlier_weights + self.intercept
        )


def fit_chain(
    matrix: SparseFeatures, labels: np.ndarray, folds: np.ndarray, min_evidence: float
) -> list[CategoryModel]:
    """Fit one model per column of ``labels``. Each label is 0, 1, or NaN if missing."""
    models = []
    prev_probs = np.empty((matrix.height, 0))
    for targets in labels.T:
        models.append(_fit_category_model(matrix, prev_probs, targets, min_evidence))
        if len(models) < labels.shape[1]:
            prev_probs = np.column_stack(
                [
                    prev_probs,
                    predict_out_of_fold(
                        matrix, prev_probs, targets, folds, min_evidence
                    ),
                ]
            )
    return models


def predict_out_of_fold(
    matrix: SparseFeatures,
    prev_probs: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    min_evidence: float,
) -> np.ndarray:
    """Predict each row's probability using a model fitted with the labels of that row's fold held out."""
    probabilities = np.zeros(matrix.height)
    for holdout_mask in (folds == fold for fold in np.unique(folds)):
        model = _fit_category_model(
            matrix, prev_probs, np.where(holdout_mask, np.nan, labels), min_evidence
        )
        probabilities[holdout_mask] = model.predict(matrix, prev_probs)[holdout_mask]
    return probabilities


def predict_chain(
    models: Sequence[CategoryModel], matrix: SparseFeatures
) -> np.ndarray:
    """Apply the models in chain order and return one column of probabilities per model."""
    probabilities = np.empty((matrix.height, 0))
    for model in models:
        probabilities = np.column_stack(
            [probabilities, model.predict(matrix, probabilities)]
        )
    return probabilities


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_category_model(
    matrix: SparseFeatures,
    prev_probs: np.ndarray,
    labels: np.ndarray,
    min_evidence: float,
) -> CategoryModel:
    """Fit an elastic-net logistic regression by coordinate descent.

    Only text features whose log-likelihood ratio for the positive class is at least ``min_evidence`` are used.
    """
    labeled_rows = np.flatnonzero(~np.isnan(labels))
    prior = (labels[labeled_rows].sum() + 0.5) / (len(labeled_rows) + 1)
    is_labeled = ~np.isnan(labels[matrix.rows])
    rows = matrix.rows[is_labeled]
    features = matrix.features[is_labeled]
    counts = np.bincount(features, minlength=matrix.width)
    positives = np.bincount(features, labels[rows], matrix.width)
    rates = (positives + 0.5 * prior) / (counts + 0.5)
    llr = (
        positives * np.log(rates / prior)
        + (counts - positives) * np.log((1 - rates) / (1 - prior))
    ) * (rates > prior)
    selected = np.argsort(-llr, kind="stable")[: np.count_nonzero(llr >= min_evidence)]

    rows_by_feature = np.split(rows, np.cumsum(counts))
    columns = [(rows_by_feature[feature], 1.0, _LASSO) for feature in selected]
    columns += [
        (labeled_rows, column[labeled_rows], 0.0) for column in prev_probs.T
    ] + [(labeled_rows, 1.0, 0.0)]
    weights = np.zeros(len(columns))
    prior_logit = np.log(prior / (1 - prior))
    logits = np.full(matrix.height, prior_logit)
    for _ in range(_MAX_SWEEPS):
        old_weights = weights.copy()
        for index, (row_indices, values, l1_penalty) in enumerate(columns):
            probabilities = _sigmoid(logits[row_indices])
            gradient = (
                (probabilities - labels[row_indices]) * values
            ).sum() + _RIDGE * weights[index]
            hessian = (probabilities * (1 - probabilities) * values**2).sum() + _RIDGE
            newton_weight = weights[index] - gradient / hessian
            thresholded_weight = np.sign(newton_weight) * max(
                abs(newton_weight) - l1_penalty / hessian, 0
            )
            step = min(max(thresholded_weight - weights[index], -_MAX_STEP), _MAX_STEP)
            weights[index] += step
            logits[row_indices] += step * values
        if np.abs(weights - old_weights).max() < _TOLERANCE:
            break
    feature_weights, chain_weights, (bias,) = np.split(weights, [len(selected), -1])
    return CategoryModel(
        np.bincount(selected, feature_weights, matrix.width),
        chain_weights,
        prior_logit + bias,
    )
