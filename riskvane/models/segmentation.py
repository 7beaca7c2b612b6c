"""Segment each series at persistent level shifts using changepoint detection."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskvane.models.arrays import map_series, standardize


def _find_last_changepoints(
    scaled: np.ndarray, penalty: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the start index of the last segment in the optimal segmentation of every series prefix.

    Uses optimal partitioning (Jackson et al., 2005). The sum of squared values is the same for all
    segmentations of a prefix, so the cost includes only the part explained by the segment means.
    """
    num_series, num_steps = scaled.shape
    prefix_sums = np.pad(scaled.cumsum(axis=1), ((0, 0), (1, 0)))
    cost = np.full((num_series, num_steps + 1), np.inf)
    cost[:, 0] = 0
    changepoints = np.zeros((num_series, num_steps + 1), dtype=int)
    for end in range(min_length, num_steps + 1):
        starts = np.arange(end - min_length + 1)
        candidate_costs = cost[:, starts] - (
            prefix_sums[:, [end]] - prefix_sums[:, starts]
        ) ** 2 / (end - starts)
        changepoints[:, end] = candidate_costs.argmin(axis=1)
        cost[:, end] = candidate_costs.min(axis=1) + penalty
    return changepoints


def _segment_series(
    values: np.ndarray, lengths: np.ndarray, min_length: int, penalty_factor: float
):
    steps = np.arange(values.shape[1])
    scaled = standardize(values, steps < lengths[:, None])
    changepoints = _find_last_changepoints(
        scaled, penalty_factor * np.log(lengths), min_length
    )

    is_segment_start = np.zeros(values.shape)
    means = np.zeros(values.shape)
    series_indices = np.arange(len(values))
    end = lengths
    while end.any():
        start = changepoints[series_indices, end]
        in_segment = (steps >= start[:, None]) & (steps < end[:, None])
        is_segment_start[series_indices, start] = 1
        means += (
            in_segment
            * (values.sum(axis=1, where=in_segment) / np.maximum(end - start, 1))[
                :, None
            ]
        )
        end = start
    return is_segment_start.cumsum(axis=1), means


def detect_level_shifts(
    means: DataFrame, min_length: int = 12, penalty_factor: float = 4.0
) -> DataFrame:
    """Find each series' minimum-cost segmentation, and return every row's `segment` number and `segment_mean`.

    The cost is the sum of squared deviations from the segment means, plus a per-segment penalty of
    `penalty_factor` * ln(rows) * series variance. Constant series, and those too short for
    two segments of `min_length` rows, are excluded.
    """
    by_series = Window.partitionBy("indicator_id")
    is_non_constant = F.min("current_value").over(by_series) < F.max(
        "current_value"
    ).over(by_series)
    non_constant_series = means.withColumn("varies", is_non_constant).filter("varies")
    kernel = partial(
        _segment_series, min_length=min_length, penalty_factor=penalty_factor
    )
    segments = map_series(
        non_constant_series,
        kernel,
        ["segment", "segment_mean"],
        min_months=2 * min_length,
    )
    return segments.withColumn("segment", F.col("segment").cast("int"))
