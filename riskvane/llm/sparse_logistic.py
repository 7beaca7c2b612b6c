"""L1-regularised logistic regression for a bounded sample with high-dimensional binary features.

Few features get a non-zero weight, so the solver uses an active set: it alternates between fitting a small
dense matrix and adding the features that best explain the residuals.

Features that always co-occur would split one weight between them, leaving each too weak on its own. To prevent
this, every frequent feature seen almost exclusively in positive rows gets a few pseudo-examples of its own.
"""

from dataclasses import dataclass

import numpy as np

_FEATURES_PER_ROUND = 48
# G-statistic (twice the log-likelihood gain) that a candidate feature must exceed. Lower values can occur by chance.
_MIN_EVIDENCE = 10.0
_MIN_ROWS = 3
_PREDICTIVE_FRACTION = 0.98
_PSEUDO_COUNT = 4
_MAX_NEWTON_STEPS = 200
_INNER_STEPS = 200
_TOLERANCE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Postings:
    """Inverted index mapping feature `f` to `rows[offsets[f]:offsets[f + 1]]`. Posting lists must be non-empty."""

    rows: np.ndarray
    offsets: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the rows that contain each feature."""
        return np.add.reduceat(values.astype(np.float32)[self.rows], self.offsets[:-1])

    def design(self, dense: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: the dense columns followed by one indicator column per feature."""
        matrix = np.zeros((len(dense), dense.shape[1] + len(features)), np.float32)
        matrix[:, : dense.shape[1]] = dense
        for column, feature in enumerate(features, dense.shape[1]):
            matrix[
                self.rows[self.offsets[feature] : self.offsets[feature + 1]], column
            ] = 1
        return matrix


def _solve_proximal_step(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic approximation at `start` plus the L1 penalty, using accelerated proximal gradient."""
    step_sizes = 1 / (np.abs(hessian).sum(axis=1) + 1e-6)
    current = lookahead = start
    for step in range(_INNER_STEPS):
        updated = lookahead - step_sizes * (gradient + hessian @ (lookahead - start))
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * penalties, 0
        )
        current, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - current
        )
    return current


def _fit_newton(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L1-penalised weights with the proximal Newton method. The first column of `design` is the intercept."""
    penalties = np.append(penalty / 100, np.full(len(weights) - 1, penalty))

    def compute_loss(candidate: np.ndarray) -> float:
        margins = (design @ candidate.astype(np.float32)).astype(float)
        return (np.logaddexp(0, margins) - labels * margins).sum() + penalties @ np.abs(
            candidate
        )

    prev_loss = compute_loss(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(design @ weights.astype(np.float32))
        scaled = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        gradient = (probabilities - labels) @ design
        hessian = (scaled.T @ scaled).astype(float)
        delta = _solve_proximal_step(weights, gradient, hessian, penalties) - weights
        while (new_loss := compute_loss(weights + delta)) > prev_loss:
            delta /= 2
        weights = weights + delta
        if prev_loss - new_loss <= _TOLERANCE * (1 + new_loss):
            return weights
        prev_loss = new_loss
    raise ArithmeticError(f"The fit did not converge in {_MAX_NEWTON_STEPS} steps.")


def _g_statistic(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return 2 * observed * np.log((observed + 1e-3) / (np.maximum(expected, 0) + 1e-3))


def fit(
    postings: Postings,
    dense: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
    max_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the `train_mask` rows only; return the selected features and the weights for their `Postings.design`."""
    labels = np.where(train_mask, labels, 0).astype(np.float32)
    counts = postings.totals(train_mask)
    positives = postings.totals(labels)
    features = np.zeros(0, np.int64)
    weights = np.zeros(dense.shape[1])
    tried = np.zeros(len(counts), bool)
    is_predictive = (positives + 1) / (counts + 2) >= _PREDICTIVE_FRACTION
    while True:
        design = postings.design(dense, features)
        one_hot = np.eye(len(weights), dtype=np.float32)[dense.shape[1] :][
            is_predictive[features]
        ]
        pseudo_examples = np.repeat(one_hot, _PSEUDO_COUNT, axis=0)
        pseudo_examples[:, 0] = 1
        all_labels = np.append(labels[train_mask], pseudo_examples[:, 0])
        weights = _fit_newton(
            np.vstack([design[train_mask], pseudo_examples]),
            all_labels,
            weights,
            penalty,
        )
        expected = postings.totals(
            train_mask * sigmoid(design @ weights.astype(np.float32))
        )
        dense_weights, sparse_weights = np.split(weights, [dense.shape[1]])
        features = features[sparse_weights != 0]
        weights = np.append(dense_weights, sparse_weights[sparse_weights != 0])

        g_scores = _g_statistic(positives, expected) + _g_statistic(
            counts - positives, counts - expected
        )
        candidates = np.flatnonzero(
            ~tried & (g_scores > _MIN_EVIDENCE) & (counts >= _MIN_ROWS)
        )
        selected = candidates[np.argsort(-g_scores[candidates], kind="stable")]
        selected = selected[: min(_FEATURES_PER_ROUND, max_features - tried.sum())]
        if not len(selected):
            return features, weights
        tried[selected] = True
        features = np.append(features, selected)
        weights = np.append(weights, np.zeros(len(selected)))
