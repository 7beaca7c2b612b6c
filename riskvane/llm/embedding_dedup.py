"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002).

In each of several hash tables, a vector is bucketed by the signs of its random projections. Vectors that
share a bucket are compared by exact cosine similarity. Identical vectors are first deduplicated into one
weighted node, and large buckets are split into blocks compared pairwise in tiles of bounded size. Each tile
emits edge counts and a spanning forest, never all pairs, and counts a pair only in the first table that finds it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskvane.llm.documents import unwrap_rows, wrap_rows
from riskvane.llm.groups import (
    connected_components,
    partition_into_tiles,
    join_group_aggregate,
)
from riskvane.llm.vectors import (
    as_matrix,
    is_valid_vector,
    paired_cosines,
    normalize_rows,
)
from riskvane.models.arrays import iter_sorted_groups
from riskvane.storage.scratch import materialize

_ROWS_PER_BATCH = 1024
_TILES_PER_BATCH = 512
_EXTRA_BITS = 4
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Hyperplanes:
    """Random hyperplanes for LSH: `tables` hash tables with `bits` hyperplanes each."""

    dimensions: int
    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        n_rows: int,
        dimensions: int,
        threshold: float,
        false_negative_rate: float,
        seed: int,
    ) -> "Hyperplanes":
        """Choose enough bits that unrelated rows rarely collide, and enough tables to meet `false_negative_rate`."""
        bits = n_rows.bit_length() + _EXTRA_BITS
        collision_prob = min((1 - math.acos(threshold) / math.pi) ** bits, 0.5)
        return cls(
            dimensions,
            bits,
            math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob)),
            seed,
        )

    @cached_property
    def _normals(self) -> np.ndarray:
        return np.rint(
            2**12
            * np.random.default_rng(self.seed).normal(
                size=(self.tables * self.bits, self.dimensions)
            )
        )

    def signatures(self, unit_vectors: np.ndarray, n_tables: int) -> np.ndarray:
        """Compute signatures for the first `n_tables` tables. Integer quantization makes them machine-independent."""
        signs = (
            np.rint(2**20 * unit_vectors) @ self._normals[: n_tables * self.bits].T > 0
        )
        return signs.reshape(len(unit_vectors), n_tables, self.bits) @ (
            1 << np.arange(self.bits)
        )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given the edges of one tile."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_tile_edges(
    tile: pa.RecordBatch, planes: Hyperplanes, threshold: float
) -> pa.RecordBatch | None:
    """Return each linked node in a tile with its component root and the `n_links` not found in an earlier table."""
    matrix = as_matrix(tile["vector"], planes.dimensions)
    side = tile["side"].to_numpy()
    unit_vectors = normalize_rows(matrix)
    left_idx = np.flatnonzero(side <= 0)
    right_idx = np.flatnonzero(side >= 0)
    cosines = unit_vectors[left_idx] @ unit_vectors[right_idx].T
    is_candidate = cosines >= threshold - _ROUNDING_TOLERANCE
    rows, columns = np.nonzero(is_candidate if side.any() else np.triu(is_candidate, 1))
    if not len(rows):
        return None

    left, right = left_idx[rows], right_idx[columns]
    is_match = cosines[rows, columns] > threshold + _ROUNDING_TOLERANCE
    is_match[~is_match] = (
        paired_cosines(matrix[left[~is_match]], matrix[right[~is_match]]) >= threshold
    )
    left, right = left[is_match], right[is_match]
    for prior_signatures in planes.signatures(unit_vectors, tile["table"][0].as_py()).T:
        is_new = prior_signatures[left] != prior_signatures[right]
        left, right = left[is_new], right[is_new]
        if not len(left):
            return None

    copies = tile["copies"].to_numpy()
    n_links = np.bincount(
        np.append(left, right), np.append(copies[right], copies[left]), len(tile)
    ).astype(np.int64)
    edge_cols = [
        tile["node"],
        tile["node"].take(_find_component_roots(left, right, len(tile))),
        n_links,
    ]
    return pa.record_batch(edge_cols, ["a", "b", "n_links"]).filter(n_links > 0)


def _build_similarity_edges(
    nodes_df: DataFrame, planes: Hyperplanes, threshold: float, block_rows: int
) -> DataFrame:
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors.slice(start, _ROWS_PER_BATCH)
            for start in range(0, len(vectors), _ROWS_PER_BATCH)
        )
        signatures = [
            planes.signatures(
                normalize_rows(as_matrix(batch, planes.dimensions)), planes.tables
            )
            for batch in batches
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * planes.tables,
            np.concatenate(signatures).ravel(),
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_batches = []
        for tile in iter_sorted_groups(batches, "tile"):
            if edges := _find_tile_edges(tile, planes, threshold):
                edge_batches.append(edges)
            if len(edge_batches) == _TILES_PER_BATCH:
                yield pa.concat_batches(edge_batches)
                edge_batches = []
        if edge_batches:
            yield pa.concat_batches(edge_batches)

    signatures_col = F.arrow_udf(compute_signatures, "array<bigint>")("vector")
    signatures_df = materialize(
        nodes_df.select("node", "label", signatures_col.alias("signs"))
    )
    buckets_df = signatures_df.select(
        "node", "label", F.posexplode("signs").alias("table", "signature")
    ).select("node", F.struct("signature", "table", "label").alias("bucket"))
    bucket_sizes_df = buckets_df.groupBy("bucket").count().filter("count > 1")
    members_df = join_group_aggregate(buckets_df, bucket_sizes_df, "bucket").join(
        nodes_df.drop("label"), "node"
    )
    n_blocks = F.ceil(F.col("count") / block_rows)
    block_id = F.pmod(F.xxhash64("node"), n_blocks)
    tiles_df = partition_into_tiles(
        members_df,
        "bucket",
        block_id,
        n_blocks,
        "bucket.table",
        "node",
        "copies",
        "vector",
    )
    return tiles_df.mapInArrow(find_edges, "a binary, b binary, n_links bigint")


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    *,
    threshold: float = 0.98,
    label_col: str | None = None,
    false_negative_rate: float = 1e-5,
    block_rows: int = 512,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors with cosine similarity of at least `threshold`, and group them into connected components.

    A pair at the threshold is missed with probability at most `false_negative_rate`, and more similar pairs
    far more rarely. Pairs below the threshold are never linked. With `label_col`, only rows with equal,
    non-null labels are compared.

    Every row is returned with `n_links` (number of other rows linked directly), `component_id` (the smallest
    id in its component) and `kept` (whether that is its own id). Vectors that are null, zero, or contain a
    null or non-finite element are never linked. Shorter vectors are zero-padded. Duplicate rows are linked
    to each other. `component_id` is null only if every id in the component is null.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    vector = F.col(vector_col)
    label = F.col(label_col) if label_col else F.lit(0)
    digest = F.concat(
        *(
            F.lpad(F.hex(F.xxhash64(F.lit(salt), label, vector)), 16, "0")
            for salt in range(2)
        )
    )
    node = F.when(is_valid_vector(vector) & label.isNotNull(), F.unhex(digest))
    wrapped_df = wrap_rows(
        vectors_df, node=node, id=F.col(id_col), label=label, vector=vector
    )
    nodes_df = materialize(
        wrapped_df.groupBy("node")
        .agg(
            *(F.min(name).alias(name) for name in ("id", "label", "vector")),
            F.count("*").alias("copies"),
        )
        .filter("node IS NOT NULL")
    )
    n_nodes, dimensions = nodes_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    planes = Hyperplanes.sized_for(
        n_nodes, dimensions or 1, threshold, false_negative_rate, seed
    )
    edges_df = materialize(
        _build_similarity_edges(nodes_df.drop("id"), planes, threshold, block_rows)
    )

    components_df = nodes_df.select("node", "id", "copies").join(
        connected_components(edges_df), "node", "left"
    )
    components_df = components_df.withColumn(
        "component", F.coalesce("component", "node")
    )
    results_df = (
        join_group_aggregate(
            components_df,
            components_df.groupBy("component").agg(F.min("id").alias("component_id")),
            "component",
        )
        .join(
            edges_df.groupBy(F.col("a").alias("node")).agg(
                F.sum("n_links").alias("others")
            ),
            "node",
            "left",
        )
        .select(
            "node",
            "component_id",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    component_id = F.coalesce("component_id", "id")
    added_columns = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("id")),
    }
    return unwrap_rows(
        wrapped_df.join(materialize(results_df), "node", "left"), added_columns
    )
