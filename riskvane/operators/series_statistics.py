"""Window statistics on monthly means: z-scores, seasonal adjustment and lead-lag correlations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskvane.functions.expressions import over_month_range
from riskvane.functions.statistics import correlation
from riskvane.operators.signals import series_window
from riskvane.storage.scratch import materialize


def standardize_signals(
    monthly_means: DataFrame, baseline_months: int = 36, min_values: int = 12
) -> DataFrame:
    """Compute each month's z-score and percentile rank against the series' preceding `baseline_months`.

    Values are shifted by the baseline's first value before summing. This is numerically stable for a
    nearly constant baseline, and gives a constant one a variance of exactly 0 and thus a null `z_score`.
    """
    value, baseline, origin, mean_offset = map(
        F.col, ("current_value", "baseline", "origin", "mean_offset")
    )
    count = F.size(baseline)
    sum_of_squares = F.aggregate(
        baseline, F.lit(0.0), lambda acc, x: acc + (x - origin - mean_offset) ** 2
    )
    return (
        monthly_means.withColumn(
            "baseline",
            F.expr(
                over_month_range("collect_list(current_value)", -baseline_months, -1)
            ),
        )
        .filter(count >= min_values)
        .withColumn("origin", baseline[0])
        .withColumn(
            "mean_offset",
            F.aggregate(baseline, F.lit(0.0), lambda acc, x: acc + (x - origin))
            / count,
        )
        .select(
            "indicator_id",
            "month",
            value,
            count.alias("baseline_count"),
            F.try_divide(
                value - origin - mean_offset, F.sqrt(sum_of_squares / (count - 1))
            ).alias("z_score"),
            (F.size(F.filter(baseline, lambda x: x < value)) / count).alias(
                "share_below"
            ),
        )
    )


def seasonal_adjustment(monthly_means: DataFrame) -> DataFrame:
    """Seasonally adjust each series using classical additive decomposition.

    The trend is a centered 12-month moving average, and the twelve seasonal effects sum to zero.
    A series is excluded unless it has a trend value for every month of the year.
    """
    value = F.col("current_value")
    month_window = series_window()
    full_series_window = Window.partitionBy("indicator_id")
    is_contiguous = F.add_months(F.lag("month", 6).over(month_window), 12) == F.lead(
        "month", 6
    ).over(month_window)
    endpoint_sum = F.lag(value, 6).over(month_window) + F.lead(value, 6).over(
        month_window
    )
    trend = (F.sum(value).over(month_window.rowsBetween(-5, 5)) + endpoint_sum / 2) / 12

    detrended = value - F.col("trend")
    effects = [
        F.avg(F.when(F.col("season") == n, detrended)).over(full_series_window)
        for n in range(12)
    ]
    seasonal = (
        F.col("effects")[F.col("season")]
        - sum(F.col("effects")[n] for n in range(12)) / 12
    )
    return (
        monthly_means.withColumns(
            {"trend": F.when(is_contiguous, trend), "season": F.month("month") - 1}
        )
        .withColumn("effects", F.array(*effects))
        .select("indicator_id", "month", value, "trend", seasonal.alias("seasonal"))
        .filter("seasonal IS NOT NULL")
        .withColumn("adjusted_value", value - F.col("seasonal"))
    )


def lead_lag_screen(
    history: DataFrame, target_id: str, max_lead: int = 12, min_pairs: int = 24
) -> DataFrame:
    """Correlate each series' year-over-year change with that of the target 0 to `max_lead` months later."""
    yoy_changes = materialize(
        history.filter("yoy_change_pct IS NOT NULL").select(
            "indicator_id", "month", "yoy_change_pct"
        )
    )
    target = (
        yoy_changes.filter(F.col("indicator_id") == target_id)
        .withColumn("lead_months", F.explode(F.sequence(F.lit(0), F.lit(max_lead))))
        .selectExpr(
            "add_months(month, -lead_months) AS month",
            "lead_months",
            "yoy_change_pct AS later_change",
        )
    )
    # Safe to broadcast: the target has one row per month and lead, regardless of input size.
    return (
        yoy_changes.join(F.broadcast(target), "month")
        .groupBy("indicator_id", "lead_months")
        .agg(
            F.count("*").alias("pair_count"),
            correlation("yoy_change_pct", "later_change").alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )
