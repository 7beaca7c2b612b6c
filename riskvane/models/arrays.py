"""Utilities for processing batches of series as NumPy matrices with one row per series."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskvane.operators.signals import compute_monthly_means

# Takes a matrix right-padded with zeros, and each row's unpadded length. Returns one matrix of
# the same shape per output.
Kernel = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]

# Limits a kernel's memory usage regardless of the Arrow batch size.
_SERIES_PER_CHUNK = 1000


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows. Null elements become NaN."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to Arrow lists."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def iter_equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and exclusive end index of each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct value of `key`. The input must be sorted by that column."""
    pending, pending_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy(zero_copy_only=False)
        for start, end in iter_equal_runs(keys):
            if pending and keys[start] != pending_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            pending_key = keys[start]
    if pending:
        yield pa.concat_batches(pending)


def standardize(values: np.ndarray, filled: np.ndarray | bool = True) -> np.ndarray:
    """Standardize the `filled` entries of each non-constant row to mean 0 and population variance 1.

    Other entries become 0. Subtracting the first value keeps near-constant rows numerically stable.
    """
    shifted = values - values[:, :1]
    centred = (shifted - shifted.mean(axis=1, where=filled, keepdims=True)) * filled
    return centred / centred.std(axis=1, where=filled, keepdims=True)


def _collect_monthly_points(monthly: DataFrame, key: str, value: str) -> DataFrame:
    """Collect each key's months and values into a chronologically sorted `points` array.

    Repartitions by key first, since map-side aggregation would not reduce the shuffle size.
    """
    points = F.sort_array(F.collect_list(F.struct("month", value)))
    return monthly.repartition(key).groupBy(key).agg(points.alias("points"))


def _run_kernel(
    kernel: Kernel, series: pa.ListArray, outputs: Sequence[str]
) -> pa.ListArray:
    lengths = series.value_lengths().to_numpy()
    values = series.flatten().to_numpy()
    results = np.empty((len(outputs), len(values)))
    # Bucket series by length so that one long series does not inflate the padding of all the others.
    length_buckets = np.ceil(np.log2(lengths))
    for bucket in np.unique(length_buckets):
        series_mask = length_buckets == bucket
        value_mask = np.repeat(series_mask, lengths)
        matrix_mask = np.arange(lengths[series_mask].max()) < lengths[series_mask, None]
        matrix = np.zeros(matrix_mask.shape)
        matrix[matrix_mask] = values[value_mask]
        for result, output in zip(results, kernel(matrix, lengths[series_mask])):
            result[value_mask] = output[matrix_mask]
    offsets = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(results), list(outputs))
    )


def map_series(
    monthly: DataFrame,
    kernel: Kernel,
    outputs: Sequence[str],
    *,
    key: str = "indicator_id",
    value: str = "current_value",
    min_months: int = 1,
) -> DataFrame:
    """Apply a kernel to each series in a monthly table and add its `outputs` as double columns.

    The table has one row per key and month, so series length is bounded by the date range. Only
    the values are sent to Python, in batches of many series.
    """
    fields_ddl = ", ".join(f"{name}: double" for name in outputs)

    @F.arrow_udf(f"array<struct<{fields_ddl}>>")
    def apply_kernel(series: pa.Array) -> pa.Array:
        chunks = (
            series.slice(offset, _SERIES_PER_CHUNK)
            for offset in range(0, len(series), _SERIES_PER_CHUNK)
        )
        return pa.concat_arrays(
            [_run_kernel(kernel, chunk, outputs) for chunk in chunks]
        )

    return (
        _collect_monthly_points(monthly, key, value)
        .filter(F.size("points") >= min_months)
        .withColumn("fitted", apply_kernel(F.col("points")[value]))
        .select(key, F.inline_outer(F.arrays_zip("points", "fitted")))
        .select(key, "points.*", "fitted.*")
    )


def build_complete_paths(
    measurements: DataFrame, first_month: date, num_months: int
) -> DataFrame:
    """Return a `path` array of monthly means for each series observed in every month of the period."""
    observation_date = F.col("observation_date")
    in_period = measurements.filter(
        (observation_date >= first_month)
        & (observation_date < F.add_months(F.lit(first_month), num_months))
    )
    complete_series = _collect_monthly_points(
        compute_monthly_means(in_period), "indicator_id", "current_value"
    ).filter(F.size("points") == num_months)
    return complete_series.selectExpr("indicator_id", "points.current_value AS path")


def drop_constant_paths(paths: DataFrame) -> DataFrame:
    """Filter out rows whose `path` is constant."""
    return paths.filter("array_min(path) < array_max(path)")


def standardize_paths(paths: DataFrame) -> DataFrame:
    """Standardize each `path` to mean 0 and population variance 1. Constant paths are dropped."""

    @F.arrow_udf("array<double>")
    def standardize_batch(lists: pa.Array) -> pa.Array:
        return to_lists(standardize(to_matrix(lists)))

    return drop_constant_paths(paths).withColumn("path", standardize_batch("path"))


def sum_by_group(
    df: DataFrame,
    reduce_batch: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Sum vectors element-wise by integer `group` into the array column `total`.

    `reduce_batch` returns a batch's distinct groups and a matrix with one row of partial sums per
    group, so only the partial sums are shuffled.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups, sums in map(reduce_batch, batches):
            yield pa.record_batch(
                [groups.astype(np.int32), to_lists(sums)], ["group", "total"]
            )

    return (
        df.mapInArrow(compute_partial_sums, "group int, total array<double>")
        .select("group", F.posexplode("total").alias("cell", "total"))
        .groupBy("group", "cell")
        .agg(F.sum("total").alias("total"))
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("cell", "total")))["total"].alias(
                "total"
            )
        )
    )


def compute_gram_matrices(
    df: DataFrame, feature_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Compute the Gram matrix (sum of feature outer products) per `group`, flattened into `total`.

    `feature_fn` maps a matrix of `path` arrays to a matrix with one row of features per path.
    """

    def sum_outer_products(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        labels = batch["group"].to_numpy()
        features = feature_fn(to_matrix(batch["path"]))
        groups = np.unique(labels)
        group_matrices = (features[labels == group] for group in groups)
        return groups, np.array(
            [(matrix.T @ matrix).ravel() for matrix in group_matrices]
        )

    return sum_by_group(df.select("group", "path"), sum_outer_products)
