"""Gold layer: score the signals of active series and aggregate them by month."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskvane.functions.dates import resolve_run_timestamp
from riskvane.functions.scoring import risk_direction, risk_score, round_score
from riskvane.operators.joins import salted_join
from riskvane.rules import CATEGORIES, DEFAULT_RULES, Rules

_LISTING_COLUMNS = ["indicator_id", "category", "interpretation"]


def _filter_active_config(config: DataFrame) -> DataFrame:
    return config.filter("is_active AND indicator_id IS NOT NULL").select(
        _LISTING_COLUMNS
    )


def _yoy_risk_score(rules: Rules) -> Column:
    return risk_score(
        F.col("yoy_change_pct"), risk_direction(F.col("interpretation")), rules.band
    )


def get_active_listings(config: DataFrame) -> DataFrame:
    """Return the distinct active listings, each with its config row count as `weight`.

    Duplicate config rows increase the weight without causing join fan-out. `first_listing` flags
    one listing per series, so counting distinct series needs no extra shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy("indicator_id").orderBy("category", "interpretation")
    )
    return (
        _filter_active_config(config)
        .groupBy(_LISTING_COLUMNS)
        .agg(F.count("*").alias("weight"))
        .withColumn("first_listing", row_number == 1)
    )


def score_listings(
    signals: DataFrame, listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join signals to listings on the exact `indicator_id` and compute a `risk_score` for each match."""
    return signals.join(listings, "indicator_id").withColumn(
        "risk_score", _yoy_risk_score(rules)
    )


def compute_weighted_scores(
    signals: DataFrame, config: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score signals against the output of `get_active_listings`, dropping inactive and unlisted series."""
    return score_listings(signals, get_active_listings(config), rules)


def risk_scores(
    signals: DataFrame, config: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one scored row per signal and matching active config row, including duplicate config rows."""
    return salted_join(
        _filter_active_config(config), signals, ["indicator_id"], split_copies=True
    ).select(
        "month",
        *_LISTING_COLUMNS,
        "current_value",
        "yoy_change_pct",
        _yoy_risk_score(rules).alias("risk_score"),
    )


def compute_worst_scores(scores: DataFrame) -> DataFrame:
    """Return the minimum score per series and month, excluding rows with no year-over-year change value."""
    return (
        scores.filter("yoy_change_pct IS NOT NULL")
        .groupBy("indicator_id", "month")
        .agg(F.min("risk_score").alias("risk_score"))
    )


def weighted_mean_score(score: Column) -> Column:
    """Return an aggregate expression for the weighted mean of `score`, ignoring nulls."""
    return F.sum(score * F.col("weight")) / F.sum(
        F.when(score.isNotNull(), F.col("weight"))
    )


def compute_score_subtotals(
    scores: DataFrame, group_col: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pre-aggregate `compute_weighted_scores` output by `group_col` and month without changing the scorecard.

    Series with the same category and score are combined into one row with a `series_count`. Only
    headline series retain their ID and metrics.
    """
    is_headline = F.col("indicator_id").isin(
        rules.unemployment_id, rules.consumer_prices_id, rules.credit_spread_id
    )
    headline_cols = [
        F.when(is_headline, F.col(name)).alias(name)
        for name in ("indicator_id", "current_value", "yoy_change_pct")
    ]
    return scores.groupBy(
        group_col, "month", "category", "risk_score", *headline_cols
    ).agg(
        F.sum("weight").alias("weight"),
        F.count_if("first_listing").alias("series_count"),
    )


def monthly_scorecard(
    scores: DataFrame,
    run_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build one row per month with the mean score, category scores and headline metrics.

    Accepts the output of `compute_weighted_scores` or `compute_score_subtotals`. The mean score covers
    all rows, including categories without a dedicated column. `per` lists additional grouping columns.
    """
    score = F.col("risk_score")

    def get_headline_metric(indicator_id: str, column: str) -> Column:
        return F.max(F.when(F.col("indicator_id") == indicator_id, F.col(column)))

    metrics = {
        "avg_risk_score": weighted_mean_score(score),
        **{
            f"{category.lower()}_score": weighted_mean_score(
                F.when(F.col("category") == category, score)
            )
            for category in CATEGORIES
        },
        "unemployment_rate": get_headline_metric(
            rules.unemployment_id, "current_value"
        ),
        "cpi_yoy_change": get_headline_metric(
            rules.consumer_prices_id, "yoy_change_pct"
        ),
        "credit_spread": get_headline_metric(rules.credit_spread_id, "current_value"),
    }
    series_count = (
        F.sum("series_count")
        if "series_count" in scores.columns
        else F.count_if("first_listing")
    )
    return scores.groupBy("month", *per).agg(
        series_count.alias("indicator_count"),
        *(round_score(metric).alias(name) for name, metric in metrics.items()),
        F.lit(resolve_run_timestamp(run_at)).alias("calculated_at"),
    )
