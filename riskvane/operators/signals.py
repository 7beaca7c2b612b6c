"""Silver layer: resample each series to monthly frequency and compute period-over-period changes.

Rows are partially aggregated by series and month before the first shuffle, so every window partition
is bounded by the number of months, regardless of how many observations a series has.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskvane.functions.dates import month_number, month_start
from riskvane.functions.expressions import (
    SUM_PARTS,
    exact_mean,
    exact_sum_terms,
    exact_total,
    is_finite,
    pct_change,
    lag_rows,
)
from riskvane.rules import DEFAULT_RULES, Rules

# Maps each change column to its lag in observed months.
CHANGE_LAGS = {"mom_change_pct": 1, "qoq_change_pct": 3, "yoy_change_pct": 12}


def series_window():
    """Return a window partitioned by series and ordered by month ascending."""
    return Window.partitionBy("indicator_id").orderBy("month")


def _change_columns(value_col: str, *, fail_on_zero: bool = False) -> list[str]:
    return [
        f"{pct_change(value_col, lag_rows(value_col, lag), fail_on_zero=fail_on_zero)} AS {name}"
        for name, lag in CHANGE_LAGS.items()
    ]


def _signal_columns(rules: Rules) -> list[str]:
    return [
        "indicator_id",
        "month",
        "current_value",
        *_change_columns("current_value", fail_on_zero=rules.fail_on_zero_base),
        "avg(current_value) OVER (PARTITION BY indicator_id ORDER BY month ROWS 2 PRECEDING)"
        " AS rolling_3month_avg",
    ]


def retention_predicate(as_of: date, rules: Rules = DEFAULT_RULES) -> str:
    """Return a SQL predicate on `month` that selects signals within the retention period."""
    if rules.signal_months is None:
        return "true"
    return f"month >= add_months(DATE '{as_of:%Y-%m-%d}', {-rules.signal_months})"


def compute_monthly_means(cleaned: DataFrame) -> DataFrame:
    """Compute the mean, row count and latest load time per series and observed month, including duplicates."""
    return (
        cleaned.filter(is_finite("value"))
        .groupBy("indicator_id", month_start("observation_date").alias("month"))
        .agg(
            F.count("*").alias("observation_count"),
            F.expr(exact_mean("value")).alias("current_value"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def compute_partial_totals(cleaned: DataFrame, *keys: str) -> DataFrame:
    """Compute the count and exact sum of finite values per key as additive partial aggregates."""
    partial_sums = [
        F.sum(F.expr(term)).alias(name)
        for name, term in zip(SUM_PARTS, exact_sum_terms("value"))
    ]
    return (
        cleaned.filter(is_finite("value"))
        .groupBy(*keys)
        .agg(F.count("*").alias("observation_count"), *partial_sums)
    )


def compute_monthly_means_from_totals(totals: DataFrame) -> DataFrame:
    """Compute monthly means from `compute_partial_totals` output keyed by series and date.

    The result is identical to averaging the underlying rows directly.
    """
    total_sql = exact_total(*(f"sum({part})" for part in SUM_PARTS))
    return (
        totals.filter("observation_count > 0")
        .groupBy("indicator_id", month_start("observation_date").alias("month"))
        .agg(F.expr(f"{total_sql} / sum(observation_count)").alias("current_value"))
    )


def compute_signal_history(
    monthly_means: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute changes over 1, 3 and 12 observed months and a three-month rolling mean for the full history."""
    return monthly_means.selectExpr(*_signal_columns(rules))


def monthly_signals(
    monthly_means: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the output of `compute_signal_history` filtered to the retention period.

    The filter is applied after computing the lags because no fixed lookback is long enough for a
    series with gaps. Months after `as_of` are retained.
    """
    return compute_signal_history(monthly_means, rules).filter(
        retention_predicate(as_of, rules)
    )


def build_monthly_signals_sql(as_of: date, rules: Rules = DEFAULT_RULES) -> str:
    """Build view SQL equivalent to `monthly_signals` over the cleaned observations in `{source}`."""
    means_sql = (
        f"SELECT indicator_id, trunc(observation_date, 'month') AS month, {exact_mean('value')}"
        f" AS current_value FROM {{source}} WHERE {is_finite('value')} GROUP BY ALL"
    )
    signals_sql = f"SELECT {', '.join(_signal_columns(rules))} FROM ({means_sql})"
    return f"SELECT * FROM ({signals_sql}) WHERE {retention_predicate(as_of, rules)}"


def monthly_history(monthly_means: DataFrame) -> DataFrame:
    """Return every observed month of each series with its lagged values and percentage changes."""
    return monthly_means.selectExpr(
        "indicator_id",
        "month",
        "observation_count",
        "current_value",
        f"{lag_rows('current_value', 1)} AS prev_month_value",
        f"{lag_rows('current_value', 3)} AS prev_3month_value",
        f"{lag_rows('current_value', 12)} AS prev_12month_value",
    ).selectExpr(
        "*",
        f"{pct_change('current_value', 'prev_month_value')} AS mom_change_pct",
        f"{pct_change('current_value', 'prev_12month_value')} AS yoy_change_pct",
    )


def month_end_values(measurements: DataFrame) -> DataFrame:
    """Return the last observation per series and month, with its change over twelve observed months.

    Ties on date are broken by the latest load time, then the highest value.
    """
    last_observation = F.max(F.struct("observation_date", "loaded_at", "value"))
    return (
        measurements.groupBy(
            "indicator_id", month_start("observation_date").alias("month")
        )
        .agg(
            last_observation["observation_date"].alias("last_date"),
            last_observation["value"].alias("last_value"),
        )
        .selectExpr(
            "*",
            f"{pct_change('last_value', lag_rows('last_value', 12))} AS yoy_change_pct",
        )
    )


def calendar_signals(monthly_means: DataFrame) -> DataFrame:
    """Forward-fill missing months, then compute changes over calendar periods."""
    month_index = month_number("month")
    gap_length = F.coalesce(
        F.lead(month_index).over(series_window()) - month_index - 1, F.lit(0)
    )
    forward_filled = (
        monthly_means.withColumn("gap_length", gap_length)
        .withColumn("months_carried", F.explode(F.sequence(F.lit(0), "gap_length")))
        .select(
            "indicator_id",
            F.add_months("month", "months_carried").alias("month"),
            F.col("current_value").alias("filled_value"),
            "months_carried",
        )
    )
    return forward_filled.selectExpr("*", *_change_columns("filled_value"))
