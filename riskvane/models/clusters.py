"""Cluster series by their standardised paths using k-means.

Unlike MLlib's, the initialisation does not depend on how the rows are partitioned: paths are first
bucketed by random hyperplanes, and the bucket means are clustered to get the initial centres.
A few Lloyd iterations over all paths then refine those centres.
"""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskvane.models.arrays import (
    build_complete_paths,
    standardize_paths,
    sum_by_group,
    to_matrix,
)
from riskvane.storage.scratch import materialize

# Maps each row of a path matrix to an integer label.
Labeller = Callable[[np.ndarray], np.ndarray]

_INIT_PLANES = 12
_INIT_RUNS = 40
_INIT_STEPS = 25
_MAX_PASSES = 1000
# Centres are rounded to this many decimals so that summation order cannot affect cluster assignment.
_CENTRE_DECIMALS = 9
_DISTANCE_TOLERANCE = 1e-7


class _ClusterStats(NamedTuple):
    """Label, size and mean of each non-empty cluster, and the number of paths that were reassigned."""

    labels: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    moved: int


def _distances(paths: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.linalg.norm(paths - centre, axis=1) for centre in centres], axis=1
    )


def _nearest_centre_indices(paths: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _distances(paths, centres).argmin(axis=1)


def _assign_cluster(centres: np.ndarray, means: np.ndarray) -> Column:
    """Return a struct of the `cluster` with the nearest centre and the `distance` to that cluster's mean."""

    @F.arrow_udf("struct<cluster: int, distance: double>")
    def assign(path_array: pa.Array) -> pa.Array:
        paths = to_matrix(path_array)
        labels = _nearest_centre_indices(paths, centres)
        fields = [
            labels.astype(np.int32),
            np.linalg.norm(paths - means[labels], axis=1),
        ]
        return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

    return assign("path").alias("fit")


def _compute_cluster_stats(
    paths: DataFrame, label: Labeller, earlier: Labeller | None = None
) -> _ClusterStats:
    """Aggregate cluster statistics in a single pass, collecting one row per label to the driver."""

    def aggregate_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        matrix = to_matrix(batch["path"])
        labels = label(matrix)
        reassigned = labels != (earlier(matrix) if earlier else labels)
        unique_labels, label_indices = np.unique(labels, return_inverse=True)
        sums = np.zeros((len(unique_labels), 2 + matrix.shape[1]))
        np.add.at(
            sums,
            label_indices,
            np.column_stack([np.ones(len(matrix)), reassigned, matrix]),
        )
        return unique_labels, sums

    labels, totals = map(
        np.array,
        zip(*sorted(sum_by_group(paths.select("path"), aggregate_batch).collect())),
    )
    sizes = totals[:, 0]
    reassigned = totals[:, 1]
    sums = totals[:, 2:]
    return _ClusterStats(labels, sizes, sums / sizes[:, None], reassigned.sum())


def _cluster_cells(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ once on the bucket means and return the centres."""
    seed_indices, sampling_weights = [], weights
    while len(seed_indices) < count and sampling_weights.any():
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = (
            weights * _distances(points, points[seed_indices]).min(axis=1) ** 2
        )
    centres = points[seed_indices]
    for _ in range(_INIT_STEPS):
        labels = _nearest_centre_indices(points, centres)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centres, previous_centres = (
            member_weights @ points / member_weights.sum(axis=1, keepdims=True),
            centres,
        )
        if np.array_equal(centres, previous_centres):
            break
    return centres


def _init_centres(paths: DataFrame, months: int, count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    planes = rng.standard_normal((months, _INIT_PLANES))
    buckets = _compute_cluster_stats(
        paths, lambda matrix: (matrix @ planes > 0) @ (1 << np.arange(_INIT_PLANES))
    )
    points = buckets.means.round(_CENTRE_DECIMALS)
    candidates = [
        _cluster_cells(points, buckets.sizes, count, rng) for _ in range(_INIT_RUNS)
    ]
    return min(
        candidates,
        key=lambda centres: buckets.sizes
        @ _distances(points, centres).min(axis=1) ** 2,
    )


def _add_farthest_centre(paths: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Add the path farthest from its nearest centre as a new centre, unless every path matches a centre."""
    farthest = (
        paths.select("path", _assign_cluster(centres, centres))
        .orderBy(F.desc("fit.distance"), "path")
        .first()
    )
    return (
        np.vstack([centres, farthest.path])
        if farthest.fit.distance > _DISTANCE_TOLERANCE
        else centres
    )


def _refine_centres(
    paths: DataFrame, centres: np.ndarray, count: int, min_stable_fraction: float
) -> Column:
    """Run Lloyd iterations until enough assignments are stable, and return the `_assign_cluster` column."""
    stats = _compute_cluster_stats(
        paths, partial(_nearest_centre_indices, centres=centres)
    )
    for _ in range(_MAX_PASSES):
        new_centres = stats.means.round(_CENTRE_DECIMALS)
        if len(new_centres) < count:
            new_centres = _add_farthest_centre(paths, new_centres)
        current_labeller = partial(
            _nearest_centre_indices, centres=centres[stats.labels]
        )
        new_stats = _compute_cluster_stats(
            paths,
            partial(_nearest_centre_indices, centres=new_centres),
            current_labeller,
        )
        if (
            len(new_centres) == len(stats.labels)
            and new_stats.moved <= (1 - min_stable_fraction) * stats.sizes.sum()
        ):
            return _assign_cluster(centres[stats.labels], stats.means)
        centres, stats = new_centres, new_stats
    raise ArithmeticError(f"The clusters did not settle in {_MAX_PASSES} passes.")


def cluster_series(
    measurements: DataFrame,
    first_month: date,
    months: int = 36,
    *,
    count: int = 6,
    min_stable_fraction: float = 0.98,
    seed: int = 0,
) -> DataFrame:
    """Return the `cluster` of each complete standardised path and its `distance` to the cluster mean.

    There are fewer than `count` clusters only if there are fewer distinct paths. At least
    `min_stable_fraction` of the series are assigned to the cluster with the nearest mean.
    """
    paths = materialize(
        standardize_paths(build_complete_paths(measurements, first_month, months))
    )
    if paths.isEmpty():
        return paths.selectExpr(
            "indicator_id", "int(NULL) AS cluster", "double(NULL) AS distance"
        )
    assignment = _refine_centres(
        paths, _init_centres(paths, months, count, seed), count, min_stable_fraction
    )
    return paths.select("indicator_id", assignment).select("indicator_id", "fit.*")
