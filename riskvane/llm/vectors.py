"""Utilities for embedding vectors in Spark columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Return a boolean column that is false if the vector is null, all zeros, or has a null or non-finite component."""
    max_value = F.array_max(vector)
    min_value = F.array_min(vector)
    has_no_nulls = F.array_size(F.array_compact(vector)) == F.array_size(vector)
    is_finite = (max_value < float("inf")) & (min_value > float("-inf"))
    return F.coalesce(
        has_no_nulls & is_finite & ((max_value > 0) | (min_value < 0)), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with one row per vector.

    Each row is scaled by a power of two, which avoids overflow and underflow when squaring and leaves
    cosine similarities bit-identical.
    """
    matrix = np.zeros((len(vectors), dimensions))
    value_mask = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / row_norms(matrix)[:, None]


def paired_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity of corresponding rows. Identical pairs give bit-identical results."""
    return (left * right).sum(axis=1) / (row_norms(left) * row_norms(right))
