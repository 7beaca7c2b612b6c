"""Find historical analogs: for each month, the earlier months with the most similar scores across all series."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskvane.functions.dates import month_from_number, month_number
from riskvane.storage.scratch import materialize_if_large


def _compare_months(histories: pa.ListArray, min_gap: int) -> pa.RecordBatch:
    """Count shared series and sum absolute score differences per pair of months, for one batch of series.

    The absolute difference of two scores equals the number of integer levels that only one of them
    reaches. All sums are therefore products of 0/1 matrices, which avoids exploding series into month pairs.
    """
    points = histories.flatten()
    months, month_indices = np.unique(
        points.field("month").to_numpy(), return_inverse=True
    )
    observed_scores = points.field("risk_score").to_numpy()
    scores = np.full((len(histories), len(months)), np.nan)
    scores[
        np.repeat(np.arange(len(histories)), histories.value_lengths().to_numpy()),
        month_indices,
    ] = observed_scores

    has_score = (~np.isnan(scores)).astype(float)
    shared_counts = has_score.T @ has_score
    positive_diffs = np.zeros_like(shared_counts)
    for level in range(observed_scores.min() + 1, observed_scores.max() + 1):
        positive_diffs += (scores >= level).T.astype(float) @ (scores < level).astype(
            float
        )
    later_idx, earlier_idx = np.nonzero(
        (months[:, None] - months >= min_gap) & (shared_counts > 0)
    )
    sums = [
        total[later_idx, earlier_idx].astype(np.int64)
        for total in (shared_counts, positive_diffs + positive_diffs.T)
    ]
    return pa.record_batch(
        [months[later_idx], months[earlier_idx], *sums],
        ["month", "analog", "shared", "difference"],
    )


def analog_months(
    scores: DataFrame, count: int = 3, min_gap: int = 12, min_shared: int = 10
) -> DataFrame:
    """Return each month's `count` nearest neighbours among the months at least `min_gap` months earlier.

    Expects one score per series and month. The distance is the mean absolute score difference over the
    series scored in both months.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_compare_months(batch["history"], min_gap) for batch in batches)

    point = F.struct(month_number("month").alias("month"), "risk_score")
    rank_window = Window.partitionBy("month").orderBy("distance", F.desc("analog"))
    return materialize_if_large(
        scores.groupBy("indicator_id")
        .agg(F.collect_list(point).alias("history"))
        .select("history")
        .mapInArrow(
            compare_batches, "month int, analog int, shared bigint, difference bigint"
        )
        .groupBy("month", "analog")
        .agg(
            F.sum("shared").alias("shared_series"),
            (F.sum("difference") / F.sum("shared")).alias("distance"),
        )
        .filter(F.col("shared_series") >= min_shared)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= count)
        .select(
            month_from_number("month").alias("month"),
            "position",
            month_from_number("analog").alias("analog_month"),
            "shared_series",
            "distance",
        )
    )
