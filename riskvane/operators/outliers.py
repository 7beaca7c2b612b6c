"""Detect outliers by median absolute deviation (MAD), using exact medians for series of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskvane.operators.joins import lookup_join
from riskvane.storage.scratch import materialize

# Scales the MAD to match the standard deviation for normally distributed data.
MAD_SCALE_FACTOR = 1.4826
_SERIES_KEY = ["indicator_id"]


def compute_exact_medians(value_counts: DataFrame, bins: int = 65_536) -> DataFrame:
    """Compute the lower `median` of each series from rows of `indicator_id`, `value` and `count`.

    Avoids sorting or collecting a whole series. Each pass builds a histogram of `bins` equal-width bins
    and keeps the one containing the median rank. Once that range has at most `bins` rows, each value
    gets its own bin, which gives the exact median. This usually takes one or two passes.
    """
    value, low, high, rank = map(F.col, ("value", "low", "high", "rank"))
    range_aggs = (
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.count("*").alias("rows"),
    )
    # Halve before subtracting so the range width cannot overflow.
    bin_number = F.floor(F.try_divide(value / 2 - low / 2, high / 2 - low / 2) * bins)
    rank_offset = F.sum("count").over(
        Window.partitionBy(_SERIES_KEY).orderBy(low)
    ) - F.col("count")

    ranges = value_counts.groupBy(_SERIES_KEY).agg(
        *range_aggs, F.expr("(sum(count) + 1) div 2 AS rank")
    )
    while True:
        ranges = materialize(
            lookup_join(value_counts, ranges, _SERIES_KEY)
            .filter(value.between(low, high))
            # Put the maximum value in its own group so that every pass narrows the range.
            .groupBy(
                *_SERIES_KEY,
                rank,
                F.when(F.col("rows") <= bins, value).otherwise(bin_number),
                value == high,
            )
            .agg(*range_aggs, F.sum("count").alias("count"))
            .withColumn("rank", rank - rank_offset)
            .filter(rank.between(1, F.col("count")))
            .select(*_SERIES_KEY, low, high, "rows", rank)
        )
        if ranges.filter(low < high).isEmpty():
            return ranges.select(*_SERIES_KEY, low.alias("median"))


def _with_window_medians(df: DataFrame) -> DataFrame:
    median_sql = "percentile_disc(0.5) WITHIN GROUP (ORDER BY {}) OVER (PARTITION BY indicator_id)"
    return df.withColumn("median_value", F.expr(median_sql.format("value"))).withColumn(
        "median_deviation", F.expr(median_sql.format("abs(value - median_value)"))
    )


def _with_histogram_medians(df: DataFrame) -> DataFrame:
    value_counts = materialize(df.groupBy("indicator_id", "value").count())
    medians = compute_exact_medians(value_counts).withColumnRenamed(
        "median", "median_value"
    )
    deviations = lookup_join(value_counts, medians, _SERIES_KEY).withColumn(
        "value", F.expr("abs(value - median_value)")
    )
    median_deviations = compute_exact_medians(deviations).withColumnRenamed(
        "median", "median_deviation"
    )
    return lookup_join(
        lookup_join(df, medians, _SERIES_KEY), median_deviations, _SERIES_KEY
    )


def value_outliers(
    measurements: DataFrame, z_threshold: float = 6.0, rows_per_task: int = 500_000
) -> DataFrame:
    """Return observations more than `z_threshold` robust standard deviations from their series' median.

    Series with up to `rows_per_task` rows use a window function. Larger ones use `compute_exact_medians`,
    so they are never shuffled into a single partition. A series with zero MAD has no outliers.
    """
    df = measurements.select("indicator_id", "observation_date", "value")
    large_series = materialize(
        df.groupBy(_SERIES_KEY).count().filter(F.col("count") > rows_per_task)
    )
    if large_series.isEmpty():
        with_medians = _with_window_medians(df)
    else:
        flagged = lookup_join(df, large_series, _SERIES_KEY, "left").select(
            *df.columns, F.nvl2("count", F.lit(1), F.lit(0))
        )
        partitioned = materialize(flagged.toDF(*df.columns, "large"), "large")
        small_series_rows, large_series_rows = (
            partitioned.filter(F.col("large") == flag).drop("large") for flag in (0, 1)
        )
        with_medians = _with_window_medians(small_series_rows).unionByName(
            _with_histogram_medians(large_series_rows)
        )
    robust_z = F.try_divide(
        F.expr("value - median_value"), MAD_SCALE_FACTOR * F.col("median_deviation")
    )
    return with_medians.withColumn("robust_z", robust_z).filter(
        F.abs("robust_z") > z_threshold
    )
