"""An inverted file (IVF) index of rotated unit vectors, stored in column blocks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskvane.llm.vectors import as_matrix, is_valid_vector, normalize_rows
from riskvane.storage.scratch import materialize

ROWS_PER_BATCH = 1024
_KMEANS_PASSES = 8
_SAMPLES_PER_LIST = 16


@dataclass(frozen=True)
class Quantizer:
    """A coarse quantizer, small enough to send to every task: a random rotation and one centroid per inverted list."""

    rotation: np.ndarray
    centroids: np.ndarray
    block_width: int

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to a float64 matrix with one row per vector."""
        return as_matrix(vectors, len(self.rotation))

    def rotate(self, matrix: np.ndarray) -> np.ndarray:
        """L2-normalize the rows and apply the rotation."""
        return (normalize_rows(matrix) @ self.rotation).astype(np.float32)

    def column_blocks(self, rotated: np.ndarray) -> dict[str, np.ndarray]:
        """Split a matrix into contiguous column blocks, keyed by output column name."""
        starts = range(0, len(self.rotation), self.block_width)
        return {
            f"block_{start}": np.ascontiguousarray(
                rotated[:, start : start + self.block_width]
            )
            for start in starts
        }

    def list_order(self, matrix: np.ndarray) -> np.ndarray:
        """Return all inverted list IDs for each row, ordered by nearest centroid first."""
        return np.argsort(-self.rotate(matrix) @ self.centroids.T, axis=1)


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. `rows` holds the `id`, original `vector`, assigned `list` and column blocks of each valid vector."""

    quantizer: Quantizer
    list_sizes: np.ndarray
    rows: DataFrame


def select_valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select `id` and `vector` from the rows with a non-null ID and a valid, non-zero vector."""
    renamed = vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    )
    return renamed.filter(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))


def _fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Run a few spherical k-means iterations. Convergence is not required: clustering affects speed, and recall is measured."""
    centroids = sample[:num_lists]
    for _ in range(_KMEANS_PASSES):
        sums = 1e-6 * centroids
        for chunk in np.array_split(sample, len(sample) // ROWS_PER_BATCH + 1):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-30
        )
    return centroids


def build_index(
    vectors: DataFrame,
    *,
    lists: int | None = None,
    block_width: int = 16,
    sample_values: int = 2**22,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Build an IVF index over all n valid vectors, using about sqrt(n) inverted lists by default.

    Centroids are fitted on a sample of at most `sample_values` vector components, which also bounds their
    size. Rows are skipped if the ID is null, or if the vector is null, all zeros, or has a null or
    non-finite component. Shorter vectors are zero-padded.
    """
    valid_vectors = select_valid_vectors(vectors, id_col, vector_col)
    count, dimensions = valid_vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    max_sample_rows = max(sample_values // dimensions, _SAMPLES_PER_LIST)
    lists = min(lists or math.isqrt(count), max_sample_rows // _SAMPLES_PER_LIST)
    sample_rows = min(max_sample_rows, 4 * _SAMPLES_PER_LIST * lists)
    sample = valid_vectors.orderBy(F.xxhash64(F.lit(seed), "id", "vector")).limit(
        sample_rows
    )

    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )[0]
    unfitted = Quantizer(rotation, np.ones((1, dimensions), np.float32), block_width)
    rotated_sample = unfitted.rotate(unfitted.matrix(sample.toArrow()["vector"]))
    quantizer = (
        Quantizer(rotation, _fit_centroids(rotated_sample, lists), block_width)
        if count
        else unfitted
    )

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                chunk = batch.slice(start, ROWS_PER_BATCH)
                rotated = quantizer.rotate(quantizer.matrix(chunk["vector"]))
                chunk = chunk.append_column(
                    "list", (rotated @ quantizer.centroids.T).argmax(axis=1)
                )
                for name, block in quantizer.column_blocks(rotated).items():
                    offsets = np.arange(len(block) + 1) * block.shape[1]
                    chunk = chunk.append_column(
                        name, pa.ListArray.from_arrays(offsets, block.ravel())
                    )
                yield chunk

    blocks_ddl = "".join(
        f", {name} array<float>" for name in quantizer.column_blocks(rotation)
    )
    indexed = materialize(
        valid_vectors.mapInArrow(
            assign_to_lists,
            f"{valid_vectors.schema.toNullable().toDDL()}, list bigint{blocks_ddl}",
        )
    )
    list_counts = indexed.groupBy("list").count().toArrow()
    list_sizes = np.zeros(len(quantizer.centroids), np.int64)
    list_sizes[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
    return VectorIndex(quantizer, list_sizes, indexed)
