"""Nowcast values that are unpublished at month end from the series already published.

For each month, a ridge regression across the published series predicts that month's change from the
previous two years of monthly changes. This captures seasonality and the common cycle, whether a series
is procyclical or countercyclical. The model is then applied to the series that are still missing.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskvane.functions.dates import month_from_number, month_number, month_number_of
from riskvane.models.arrays import compute_gram_matrices, to_matrix
from riskvane.operators.vintages import (
    OPEN_ENDED_RUN,
    compute_arrival_totals,
    first_run_after,
    build_monthly_vintages,
)
from riskvane.storage.scratch import materialize

_LOOKBACK_MONTHS = 24
# Clip at this multiple of the median absolute change, so outliers such as decimal errors do not skew the fit.
_MAX_SCALED_CHANGE = 4.0


def _build_point_in_time_paths(
    measurements: DataFrame, first_run: int, last_run: int
) -> DataFrame:
    """Return the `path` of means as of month end and the final mean, per series and month (`group`).

    Each path ends with that month and is null where no value was available.
    """
    max_lag = _LOOKBACK_MONTHS + 1
    start = month_from_number(F.lit(first_run - max_lag))
    end = F.last_day(month_from_number(F.lit(last_run)))
    recent = measurements.filter(F.col("observation_date").between(start, end))
    known_from = F.greatest(
        first_run_after("loaded_at", run_day=1) - 1, F.lit(first_run)
    )
    vintages = build_monthly_vintages(
        compute_arrival_totals(recent, F.least(known_from, F.lit(last_run + 1)))
    )

    month_index = month_number("month")
    run = F.col("group")
    age = F.col("age")
    runs = F.sequence(
        F.greatest(month_index, F.lit(first_run)),
        F.least(month_index + max_lag, F.lit(last_run)),
    )
    as_of_value = F.when(
        run.between(F.col("known_from"), F.col("known_until")), F.col("current_value")
    )
    final_value = F.when(
        (age == 0) & (F.col("known_until") == OPEN_ENDED_RUN), F.col("current_value")
    )
    path_sql = ", ".join(
        f"max(if(age = {lag}, known, NULL))" for lag in range(max_lag, -1, -1)
    )
    return (
        vintages.withColumn("group", F.explode(runs))
        .withColumns({"age": run - month_index, "known": as_of_value})
        .groupBy("indicator_id", "group")
        .agg(
            F.expr(f"array({path_sql})").alias("path"),
            F.max(final_value).alias("actual_value"),
        )
        .filter(F.element_at("path", -2).isNotNull())
    )


def _scale_monthly_changes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's scaled, clipped monthly changes (0 where missing) and its scale.

    The scale is the median magnitude of the path's past non-zero changes.
    """
    changes = np.nan_to_num(np.diff(paths), nan=0.0, posinf=0.0, neginf=0.0)
    magnitudes = -np.sort(-np.abs(changes[:, :-1]), axis=1)
    scale = np.take_along_axis(
        magnitudes, np.count_nonzero(magnitudes, axis=1, keepdims=True) // 2, axis=1
    )
    scaled = np.divide(changes, scale, out=np.zeros_like(changes), where=scale > 0)
    return scaled.clip(-_MAX_SCALED_CHANGE, _MAX_SCALED_CHANGE), scale[:, 0]


def nowcast_missing_series(
    measurements: DataFrame, first_month: date, last_month: date, ridge: float = 50.0
) -> DataFrame:
    """For each month in the range, nowcast the unpublished series that have a value for the previous month.

    Each estimate uses only rows loaded by the end of its month. With few published series to
    train on, it stays close to `carried_value`, the last known mean.
    """
    first_run = month_number_of(first_month)
    last_run = month_number_of(last_month)
    paths = materialize(_build_point_in_time_paths(measurements, first_run, last_run))
    is_published = F.element_at("path", -1).isNotNull()

    weights = np.zeros((last_run - first_run + 1, _LOOKBACK_MONTHS))
    for run, flat_gram in compute_gram_matrices(
        paths.filter(is_published), lambda matrix: _scale_monthly_changes(matrix)[0]
    ).collect():
        gram = np.reshape(flat_gram, (_LOOKBACK_MONTHS + 1, -1))
        coefficients = np.linalg.solve(
            gram[:-1, :-1] + ridge * np.eye(_LOOKBACK_MONTHS), gram[:-1, -1]
        )
        # Round so that the weights do not depend on the order in which task results were summed.
        weights[run - first_run] = coefficients.round(8)

    @F.arrow_udf("double")
    def predict_change(runs: pa.Array, path_array: pa.Array) -> pa.Array:
        changes, scale = _scale_monthly_changes(to_matrix(path_array))
        return pa.array(
            (changes[:, :-1] * weights[runs.to_numpy() - first_run]).sum(axis=1) * scale
        )

    last_known_value = F.element_at("path", -2)
    return paths.filter(~is_published).select(
        "indicator_id",
        month_from_number("group").alias("month"),
        last_known_value.alias("carried_value"),
        (last_known_value + predict_change("group", "path")).alias("nowcast"),
        "actual_value",
    )
