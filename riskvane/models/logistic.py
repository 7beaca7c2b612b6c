"""Logistic regression using Newton's method, with the loss and derivatives aggregated on the executors."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_PASSES = 200
# Convergence is quadratic, so a full Newton step of this size leaves an error of about its square.
_CONVERGENCE_TOLERANCE = 1e-5
# Weights are rounded to this many decimals so that summation order does not affect the predictions.
_WEIGHT_DECIMALS = 8


def _margin_expr(features: Sequence[str], weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight!r}D * {name}"
        for weight, name in zip(weights.tolist(), ["1", *features])
    )


def _loss_and_derivatives(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    weights: np.ndarray,
    ridge: float,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the regularised loss, gradient and Hessian in a single pass, collecting one row to the driver."""
    inputs, (rows, columns) = ["1", *features], np.triu_indices(len(weights))
    terms = [
        f"greatest(_margin, 0) + log1p(exp(-abs(_margin))) - {label} * _margin",
        *(f"(_chance - {label}) * {name}" for name in inputs),
        *(
            f"_chance * (1 - _chance) * {inputs[row]} * {inputs[column]}"
            for row, column in zip(rows, columns)
        ),
    ]
    margin = _margin_expr(features, weights)
    scored = examples.selectExpr(
        "*", f"{margin} AS _margin", "(1 + tanh(_margin / 2)) / 2 AS _chance"
    )
    sums = np.array(
        scored.selectExpr(*(f"coalesce(sum({term}), 0)" for term in terms)).first()
    )
    hessian = np.zeros((len(weights), len(weights)))
    hessian[rows, columns] = hessian[columns, rows] = sums[1 + len(weights) :]
    loss = sums[0] + ridge * weights @ weights / 2
    gradient = sums[1 : 1 + len(weights)] + ridge * weights
    return loss, gradient, hessian + ridge * np.eye(len(weights))


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: str, ridge: float = 1.0
) -> Column:
    """Fit the model and return the probability that `label` is 1 as an expression over the feature columns.

    Each iteration scans `examples`, so it should be materialised first. Raises `ArithmeticError` if the
    fit does not converge.
    """
    weights = np.zeros(len(features) + 1)
    step = np.zeros(len(features) + 1)
    best_loss = np.inf
    for _ in range(_MAX_PASSES):
        loss, gradient, hessian = _loss_and_derivatives(
            examples, features, label, weights - step, ridge
        )
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        weights = weights - step
        step = np.linalg.solve(hessian, gradient)
        best_loss = loss
        if np.abs(step).max() <= _CONVERGENCE_TOLERANCE:
            return F.expr(
                f"(1 + tanh(({_margin_expr(features, (weights - step).round(_WEIGHT_DECIMALS))}) / 2)) / 2"
            )
    raise ArithmeticError(f"The fit did not converge in {_MAX_PASSES} passes.")
