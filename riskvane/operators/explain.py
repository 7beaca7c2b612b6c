"""Explain and stress-test the monthly decisions. `scores` is always the output of `compute_weighted_scores`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskvane.functions.dates import month_start, explode_periods
from riskvane.functions.expressions import pct_change, lag_rows
from riskvane.functions.scoring import (
    confidence,
    regime,
    risk_direction,
    risk_score,
    round_score,
)
from riskvane.operators.scoring import (
    get_active_listings,
    weighted_mean_score,
    score_listings,
    compute_weighted_scores,
)
from riskvane.operators.signals import CHANGE_LAGS, retention_predicate, series_window
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage.scratch import materialize_if_large


def decision_drivers(scores: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` series with the largest adverse change per month and category.

    Spark applies the `top_n` limit within each task before the shuffle, so a large category is
    never ranked in full by a single task.
    """
    rank_window = Window.partitionBy("month", "category").orderBy(
        F.desc("adverse_change_pct"), "indicator_id"
    )
    return (
        scores.filter("category IS NOT NULL AND risk_score < 0")
        .withColumn("adverse_change_pct", F.abs("yoy_change_pct"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "month",
            "category",
            "position",
            "indicator_id",
            "adverse_change_pct",
            "risk_score",
            "current_value",
        )
    )


def decision_lineage(
    measurements: DataFrame,
    config: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the observations that feed each month's decision, by role and source.

    The role is 'current' for observations dated in the month, and 'base' for its year-over-year baseline.
    """
    lag = CHANGE_LAGS["yoy_change_pct"]
    year_ahead_window = (
        Window.partitionBy("indicator_id").orderBy("position").rangeBetween(lag, lag)
    )
    # Avoid a semi join: Spark would push it below the aggregation and sort all raw rows of a series in one task.
    active_ids = (
        get_active_listings(config).filter("first_listing").select("indicator_id")
    )
    source_stats = (
        measurements.groupBy(
            "indicator_id", month_start("observation_date").alias("month"), "source"
        )
        .agg(
            F.count("*").alias("rows"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
        .withColumn("position", F.dense_rank().over(series_window()))
        .withColumn("base_of", F.max("month").over(year_ahead_window))
        .join(active_ids, "indicator_id")
    )
    month_by_role = F.create_map(F.lit("current"), "month", F.lit("base"), "base_of")
    return materialize_if_large(
        source_stats.select(
            "source",
            "rows",
            "first",
            "last",
            F.explode(month_by_role).alias("role", "month"),
        )
        .filter(f"month IS NOT NULL AND {retention_predicate(as_of, rules)}")
        .groupBy("month", "role", "source")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("series_count"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )
    )


def decision_caveats(
    monthly_means: DataFrame,
    config: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count each month's series with an unreliable year-over-year change, and compute the regime without them.

    The scoring method treats a missing change as favourable, flips the sign of a change from a
    negative base, and uses a base more than a year old after a gap in the series.
    """
    lag = CHANGE_LAGS["yoy_change_pct"]
    signals = monthly_means.selectExpr(
        "indicator_id",
        "month",
        f"{pct_change('current_value', lag_rows('current_value', lag))} AS yoy_change_pct",
        f"{lag_rows('current_value', lag)} < 0 AS negative_base",
        f"{lag_rows('month', lag)} < add_months(month, {-lag}) AS old_base",
    ).filter(retention_predicate(as_of, rules))
    is_first_listing = F.col("first_listing")
    score = F.col("risk_score")
    is_reliable = F.expr(
        "yoy_change_pct IS NOT NULL AND NOT negative_base AND NOT old_base"
    )
    avg_score = round_score(weighted_mean_score(score))
    reliable_avg_score = round_score(weighted_mean_score(F.when(is_reliable, score)))
    return (
        compute_weighted_scores(signals, config, rules)
        .groupBy("month")
        .agg(
            F.count_if(is_first_listing).alias("indicator_count"),
            F.count_if(is_first_listing & F.isnull("yoy_change_pct")).alias(
                "without_change"
            ),
            F.count_if(is_first_listing & F.col("negative_base")).alias(
                "with_negative_base"
            ),
            F.count_if(is_first_listing & F.col("old_base")).alias("with_old_base"),
            avg_score.alias("avg_risk_score"),
            regime(avg_score, rules).alias("regime"),
            reliable_avg_score.alias("sound_score"),
            regime(reliable_avg_score, rules).alias("sound_regime"),
        )
    )


def threshold_sweep(
    scores: DataFrame,
    bands: Sequence[int] = (2, 5, 10, 15, 20),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each month's decision for every lag and band, and flag whether it `differs` from the baseline.

    All scenarios are computed in a single aggregation, so the scores are read and shuffled once.
    """
    direction = risk_direction(F.col("interpretation"))
    scenarios = [
        F.struct(
            F.lit(lag).alias("lag_rows"),
            F.lit(band).alias("band"),
            weighted_mean_score(
                risk_score(F.col(change_column), F.col("direction"), band)
            ).alias("avg_risk_score"),
        )
        for change_column, lag in CHANGE_LAGS.items()
        for band in bands
    ]
    score = round_score(F.col("avg_risk_score"))
    return (
        scores.withColumn("direction", direction)
        .groupBy("month")
        .agg(
            F.array(*scenarios).alias("settings"),
            round_score(weighted_mean_score(F.col("risk_score"))).alias("standard"),
        )
        .select("month", "standard", F.inline("settings"))
        .select(
            "lag_rows",
            "band",
            "month",
            score.alias("avg_risk_score"),
            regime(score, rules).alias("regime"),
            confidence(score, rules).alias("confidence"),
            (regime(score, rules) != regime(F.col("standard"), rules)).alias("differs"),
        )
    )


def config_change_impact(
    signals: DataFrame,
    old_config: DataFrame,
    new_config: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each month's decision under two configurations and count the affected series."""
    old_listings = get_active_listings(old_config).withColumn("edition", F.lit("old"))
    new_listings = get_active_listings(new_config).withColumn("edition", F.lit("new"))
    scores = score_listings(signals, old_listings.unionByName(new_listings), rules)

    def aggregate_scores(version: str) -> Column:
        matches_version = F.col("edition") == version
        return F.struct(
            F.sum(F.when(matches_version, F.expr("risk_score * weight"))).alias(
                "points"
            ),
            F.sum(F.when(matches_version, F.col("weight"))).alias("weight"),
            F.bit_or(
                F.when(matches_version, F.expr("shiftleft(1, risk_score + 2)"))
            ).alias("score_set"),
        ).alias(version)

    old_totals = F.col("old")
    new_totals = F.col("new")
    return (
        scores.groupBy("indicator_id", "month")
        .agg(aggregate_scores("old"), aggregate_scores("new"))
        .groupBy("month")
        .agg(
            F.nullifzero(F.count(old_totals["weight"])).alias("old_count"),
            F.nullifzero(F.count(new_totals["weight"])).alias("new_count"),
            _weighted_mean_score(old_totals).alias("old_score"),
            _weighted_mean_score(new_totals).alias("new_score"),
            regime(_weighted_mean_score(old_totals), rules).alias("old_regime"),
            regime(_weighted_mean_score(new_totals), rules).alias("new_regime"),
            F.count_if(old_totals["weight"].isNull()).alias("series_added"),
            F.count_if(new_totals["weight"].isNull()).alias("series_removed"),
            F.count_if(old_totals["score_set"] != new_totals["score_set"]).alias(
                "series_rescored"
            ),
        )
    )


def _weighted_mean_score(totals: Column) -> Column:
    return round_score(F.sum(totals["points"]) / F.sum(totals["weight"]))


def category_rollup(scores: DataFrame) -> DataFrame:
    """Roll up mean score and adverse share by category and month, with quarterly, yearly and all-time totals.

    A series is counted only at its first score in each period, detected from the month of its previous score.
    This keeps one aggregation buffer per result row, whereas a distinct count would also need one per series.
    The scores stay partitioned by series, so no series ids are shuffled.
    """
    group_columns = ["all_categories", "category"]
    month_window = Window.partitionBy("indicator_id", *group_columns).orderBy("month")
    is_first_in_period = F.expr(
        "previous_month IS NULL OR previous_month < period_start"
    )
    return materialize_if_large(
        scores.withColumn("all_categories", F.explode(F.lit([False, True])))
        .withColumn("category", F.when(~F.col("all_categories"), F.col("category")))
        .withColumn("previous_month", F.lag("month").over(month_window))
        .select("*", explode_periods("month", "month", "quarter", "year", "all"))
        .groupBy("grain", "period_start", *group_columns)
        .agg(
            F.sum("weight").alias("score_count"),
            F.count_if(is_first_in_period).alias("series_count"),
            weighted_mean_score(F.col("risk_score")).alias("mean_score"),
            weighted_mean_score((F.col("risk_score") < 0).cast("int")).alias(
                "adverse_share"
            ),
        )
    )


def score_transitions(scores: DataFrame) -> DataFrame:
    """Compute score transition counts and probabilities between consecutive calendar months, per category."""
    month_window = Window.partitionBy(
        "indicator_id", "category", "interpretation"
    ).orderBy("month")
    is_consecutive = F.add_months(F.lag("month").over(month_window), 1) == F.col(
        "month"
    )
    from_score_total = F.sum("transition_count").over(
        Window.partitionBy("category", "from_score")
    )
    return (
        scores.filter("category IS NOT NULL AND interpretation IS NOT NULL")
        .withColumn(
            "from_score", F.when(is_consecutive, F.lag("risk_score").over(month_window))
        )
        .filter("from_score IS NOT NULL")
        .groupBy("category", "from_score", F.col("risk_score").alias("to_score"))
        .agg(F.count("*").alias("transition_count"))
        .withColumn("probability", F.col("transition_count") / from_score_total)
    )


def approx_change_quantiles(
    risk_scores: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate year-over-year change quantiles by month and category, with a relative rank error of 1/`accuracy`."""
    quantiles = F.percentile_approx(
        "yoy_change_pct", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        risk_scores.filter("category IS NOT NULL AND yoy_change_pct IS NOT NULL")
        .groupBy("month", "category")
        .agg(
            F.count("*").alias("change_count"),
            *(
                quantiles[index].alias(f"p{percentile:02d}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
