"""Find highly correlated series using locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Random hyperplanes (Charikar, 2002) hash highly correlated series to the same bucket in at least one
band. Exact correlations are then computed per bucket by matrix products, so tasks emit only verified pairs.
"""

import math
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskvane.models.arrays import (
    build_complete_paths,
    iter_sorted_groups,
    standardize_paths,
    to_lists,
    to_matrix,
)
from riskvane.operators.joins import lookup_join
from riskvane.storage.scratch import materialize

_SERIES_PER_BUCKET = 64
_BUCKET_KEY = ["band", "bucket"]


def choose_lsh_params(
    series_count: int, threshold: float, miss_chance: float
) -> tuple[int, int]:
    """Return the bits per band that keep buckets small, and the band count that meets `miss_chance` at `threshold`."""
    bits = max(1, math.ceil(math.log2(max(series_count, 1) / _SERIES_PER_BUCKET)))
    collision_probability = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(
        math.log(miss_chance) / math.log(max(1 - collision_probability, miss_chance))
    )


def _compute_lsh_buckets(paths: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Hash each path to one bucket per band. Rounding to integers makes the hash deterministic across tasks."""
    bands, bits, dimensions = planes.shape
    hash_bits = np.rint(2**20 * paths) @ planes.reshape(-1, dimensions).T > 0
    return hash_bits.reshape(len(paths), bands, bits) @ (1 << np.arange(bits))


def _with_lsh_buckets(paths: DataFrame, planes: np.ndarray) -> DataFrame:
    """Explode each path into one row per `band`, with its LSH `bucket`."""

    @F.arrow_udf("array<bigint>")
    def hash_paths(path_array: pa.Array) -> pa.Array:
        return to_lists(_compute_lsh_buckets(to_matrix(path_array), planes))

    hashed = materialize(paths.withColumn("buckets", hash_paths("path")))
    return hashed.select(*paths.columns, F.posexplode("buckets").alias(*_BUCKET_KEY))


def _assign_tiles(bucketed: DataFrame, block_size: int) -> DataFrame:
    """Split skewed buckets into blocks, and replicate each row to every `tile` (block pair) that includes its block."""
    skewed_buckets = materialize(
        bucketed.groupBy(_BUCKET_KEY)
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        lookup_join(bucketed, skewed_buckets, _BUCKET_KEY, "left")
        .withColumn("block", F.pmod(F.xxhash64("indicator_id"), num_blocks))
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0).cast("long"), num_blocks - 1))
        )
        .select(
            F.concat_ws(
                "/",
                *_BUCKET_KEY,
                F.least("block", "partner"),
                F.greatest("block", "partner"),
            ).alias("tile"),
            F.signum(F.col("block") - F.col("partner")).alias("side"),
            *("band", "indicator_id", "path"),
        )
    )


def _find_pairs_in_tile(
    tile: pa.RecordBatch, planes: np.ndarray, threshold: float
) -> pa.RecordBatch | None:
    paths = to_matrix(tile["path"])
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    correlations = paths[left] @ paths[right].T / paths.shape[1]
    is_match = correlations >= threshold
    rows, columns = np.nonzero(is_match if side.any() else np.triu(is_match, 1))
    if not len(rows):
        return None

    # Emit each pair only from the first band in which it collides, so no deduplication is needed.
    for previous_buckets in _compute_lsh_buckets(
        paths, planes[: tile["band"][0].as_py()]
    ).T:
        no_collision = previous_buckets[left[rows]] != previous_buckets[right[columns]]
        rows = rows[no_collision]
        columns = columns[no_collision]
    ids = tile["indicator_id"]
    fields = [
        ids.take(left[rows]),
        ids.take(right[columns]),
        np.minimum(correlations[rows, columns], 1.0),
    ]
    return pa.record_batch(fields, ["one", "other", "correlation"])


def correlated_series_pairs(
    measurements: DataFrame,
    first_month: date,
    months: int = 37,
    *,
    threshold: float = 0.98,
    miss_chance: float = 1e-4,
    block_size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return pairs of complete series whose monthly differences have a correlation of at least `threshold`.

    There are no false positives, and the false negative probability is at most `miss_chance`. No task
    holds more than about two blocks of `block_size` series, even if most series are duplicates.
    """
    differences = F.zip_with(
        F.slice("path", 2, months - 1),
        F.slice("path", 1, months - 1),
        lambda x, y: x - y,
    )
    differenced_paths = build_complete_paths(
        measurements, first_month, months
    ).withColumn("path", differences)
    paths = materialize(standardize_paths(differenced_paths))
    bits, bands = choose_lsh_params(paths.count(), threshold, miss_chance)
    planes = np.rint(
        2**12 * np.random.default_rng(seed).standard_normal((bands, bits, months - 1))
    )

    def find_pairs_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return filter(
            None,
            (
                _find_pairs_in_tile(tile, planes, threshold)
                for tile in iter_sorted_groups(batches, "tile")
            ),
        )

    return (
        _assign_tiles(_with_lsh_buckets(paths, planes), block_size)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            find_pairs_in_partition, "one string, other string, correlation double"
        )
        .selectExpr(
            "least(one, other) AS first_id",
            "greatest(one, other) AS second_id",
            "correlation",
        )
    )
