"""Per-series smoothing with Holt's linear trend method and the Hodrick-Prescott filter.

Both treat the observed months as evenly spaced, so a gap counts as one step.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from riskvane.models.arrays import map_series

# Standard Hodrick-Prescott smoothing parameter for monthly data (Ravn and Uhlig, 2002).
MONTHLY_HP_LAMBDA = 129_600.0


def _holt(
    values: np.ndarray, lengths: np.ndarray, level_gain: float, slope_gain: float
):
    level = values.copy()
    slope = np.zeros_like(values)
    for step in range(1, lengths.max()):
        previous_level = level[:, step - 1]
        previous_slope = slope[:, step - 1]
        level[:, step] = level_gain * values[:, step] + (1 - level_gain) * (
            previous_level + previous_slope
        )
        slope[:, step] = (
            slope_gain * (level[:, step] - previous_level)
            + (1 - slope_gain) * previous_slope
        )
    return level, slope


def smooth_levels(
    means: DataFrame, level_gain: float = 0.3, slope_gain: float = 0.1
) -> DataFrame:
    """Add `level` and `slope` using Holt's exponential smoothing. Later months never affect a row."""
    return map_series(
        means,
        partial(_holt, level_gain=level_gain, slope_gain=slope_gain),
        ["level", "slope"],
    )


def _hodrick_prescott(values: np.ndarray, lengths: np.ndarray, stiffness: float):
    """Solve (DD' + I/stiffness) w = Dx for the second-difference matrix D; the cycle is then D'w.

    The system is pentadiagonal with the same bands at every length, so all series share one Cholesky
    factor and the cost is linear in their length. Work arrays are padded by two steps on each side.
    """
    num_diffs = values.shape[1] - 2
    diagonal = np.ones(num_diffs + 4)
    subdiag1 = np.zeros(num_diffs + 4)
    subdiag2 = np.zeros(num_diffs + 4)
    w = np.zeros((num_diffs + 4, len(values)))
    w[2:-2] = np.diff(values, 2).T
    steps = range(2, num_diffs + 2)
    for i in steps:
        diagonal[i] = np.sqrt(6 + 1 / stiffness - subdiag1[i] ** 2 - subdiag2[i] ** 2)
        subdiag1[i + 1] = (-4 - subdiag2[i + 1] * subdiag1[i]) / diagonal[i]
        subdiag2[i + 2] = 1 / diagonal[i]
        w[i] = (w[i] - subdiag1[i] * w[i - 1] - subdiag2[i] * w[i - 2]) / diagonal[i]
    for i in reversed(steps):
        w[i] = np.where(
            i < lengths,
            (w[i] - subdiag1[i + 1] * w[i + 1] - subdiag2[i + 2] * w[i + 2])
            / diagonal[i],
            0,
        )
    cycle = np.diff(w.T, 2)
    return values - cycle, cycle


def decompose_trend_cycle(
    means: DataFrame, stiffness: float = MONTHLY_HP_LAMBDA, min_months: int = 24
) -> DataFrame:
    """Decompose each series with at least `min_months` rows into its Hodrick-Prescott `trend` and `cycle`."""
    kernel = partial(_hodrick_prescott, stiffness=stiffness)
    return map_series(means, kernel, ["trend", "cycle"], min_months=max(min_months, 3))
