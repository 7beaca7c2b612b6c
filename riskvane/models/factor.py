"""Extract the common factor across all series using principal component analysis."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskvane.models.arrays import (
    build_complete_paths,
    compute_gram_matrices,
    standardize,
    to_lists,
    to_matrix,
    drop_constant_paths,
)

_TIE_TOLERANCE = 1e-12


def _top_eigenpairs(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each matrix's top eigenvector and eigenvalue, with the largest-magnitude entry made positive."""
    eigenvalues, eigenvectors = np.linalg.eigh(grams)
    components = eigenvectors[:, :, -1]
    magnitudes = np.abs(components)
    max_indices = (
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - _TIE_TOLERANCE
    ).argmax(axis=1, keepdims=True)
    return (
        components * np.sign(np.take_along_axis(components, max_indices, axis=1)),
        eigenvalues[:, -1],
    )


def compute_common_factor(
    measurements: DataFrame, first_month: date, months: int = 36
) -> DataFrame:
    """Return the first principal component of all complete standardised paths, one row per month.

    The paths are aggregated into one months-by-months Gram matrix, regardless of the number of series.
    """

    @F.arrow_udf(
        "struct<factor: array<double>, explained_share: double, series_count: bigint>"
    )
    def compute_principal_component(flat_grams: pa.Array) -> pa.Array:
        grams = to_matrix(flat_grams).reshape(-1, months, months)
        components, eigenvalues = _top_eigenpairs(grams)
        # Every standardised path adds exactly `months` to the trace.
        trace = np.trace(grams, axis1=1, axis2=2)
        fields = (
            to_lists(components),
            pa.array(eigenvalues / trace),
            pa.array(np.rint(trace / months).astype(int)),
        )
        return pa.StructArray.from_arrays(
            fields, ["factor", "explained_share", "series_count"]
        )

    paths = drop_constant_paths(build_complete_paths(measurements, first_month, months))
    return (
        compute_gram_matrices(paths.withColumn("group", F.lit(0)), standardize)
        .select(compute_principal_component("total").alias("fit"))
        .select(F.posexplode_outer("fit.factor").alias("step", "factor"), "fit")
        .select(
            F.add_months(F.lit(first_month), "step").alias("month"),
            "factor",
            "fit.explained_share",
            "fit.series_count",
        )
    )
