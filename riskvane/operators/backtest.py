"""Backtest each watchlist's regime-based allocation against a fixed-mix benchmark."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskvane.functions.dates import utc_date
from riskvane.operators.joins import apply_bloom_filter
from riskvane.operators.scoring import compute_weighted_scores
from riskvane.operators.vintages import signals_known_later
from riskvane.operators.watchlists import (
    DECISION_KEY,
    watchlist_decisions,
    watchlist_window,
)
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage.scratch import materialize
from riskvane.storage.sizing import repartition_if_large

# Equally weighted asset classes held in each regime. Any other regime falls back to FIXED_MIX.
HOLDINGS_BY_REGIME = {"RISK_ON": ("STOCKS",), "RISK_OFF": ("BONDS", "METALS")}
FIXED_MIX = ("STOCKS", "BONDS", "METALS")
# Data for month M arrives during M+1, so its decision takes effect in M+2 at the earliest.
DELAY_MONTHS = 2


def _portfolio_return(asset_classes: tuple[str, ...]) -> Column:
    return F.sum(
        F.when(
            F.col("asset_class").isin(*asset_classes), F.col("class_return")
        ).otherwise(0)
    ) / len(asset_classes)


def _cumulative_growth(return_column: str) -> Column:
    return F.product(1 + F.col(return_column) / 100).over(watchlist_window())


def _prefilter_measurements(
    measurements: DataFrame, config: DataFrame, members: DataFrame, last_month: Column
) -> DataFrame:
    """Keep measurements available in time for `last_month` whose series a watchlist scores, without shuffling them.

    Bloom filter false positives are removed by the later joins with `config` and `members`.
    """
    active_ids = config.filter("is_active").select("indicator_id").distinct()
    scored_ids = (
        members.select("indicator_id").distinct().join(active_ids, "indicator_id")
    )
    available_measurements = measurements.filter(
        (utc_date("loaded_at") < last_month)
        & (F.col("observation_date") < F.add_months(last_month, 1 - DELAY_MONTHS))
    )
    return apply_bloom_filter(available_measurements, scored_ids)


def regime_backtest(
    measurements: DataFrame,
    config: DataFrame,
    members: DataFrame,
    class_returns: DataFrame,
    first_month: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each watchlist's monthly return, wealth and drawdown when rebalancing on its regime decisions.

    Each month's allocation follows the decision for two months earlier, using only rows loaded before the
    month began. Transaction costs are ignored, and a missing asset class return is treated as zero.
    """
    portfolio_returns = materialize(
        class_returns.filter(
            F.col("asset_class").isin(*FIXED_MIX) & (F.col("month") >= first_month)
        )
        .groupBy("month")
        .agg(
            _portfolio_return(FIXED_MIX).alias("fixed"),
            *(
                _portfolio_return(holdings).alias(regime)
                for regime, holdings in HOLDINGS_BY_REGIME.items()
            )
        )
    )
    # `portfolio_returns` has one row per month, regardless of input size.
    min_month, max_month = (
        F.lit(month).cast("date")
        for month in portfolio_returns.agg(F.min("month"), F.max("month")).first()
    )
    months = F.explode(
        F.sequence(min_month, max_month, F.expr("INTERVAL 1 MONTH"))
    ).alias("month")
    date_spine = members.select("watchlist_id").distinct().select("*", months)

    signals = signals_known_later(
        _prefilter_measurements(measurements, config, members, max_month),
        first_month,
        DELAY_MONTHS,
    )
    scores = compute_weighted_scores(signals, config, rules).withColumn(
        "month", F.add_months("month", DELAY_MONTHS)
    )
    decisions = watchlist_decisions(scores, members, rules, single_pass=True)
    # Portfolio returns are the same for every watchlist, so join them only after the last shuffle.
    monthly_decisions = repartition_if_large(
        date_spine.join(decisions, DECISION_KEY, "left").repartition("watchlist_id"),
        "watchlist_id",
    )
    strategy_return = F.coalesce(
        *(
            F.when(F.col("regime") == regime, F.col(regime))
            for regime in HOLDINGS_BY_REGIME
        ),
        "fixed"
    )
    peak_wealth = F.greatest(F.max("wealth").over(watchlist_window()), F.lit(1.0))
    return (
        monthly_decisions.join(F.broadcast(portfolio_returns), "month")
        .withColumn("return_pct", strategy_return)
        .withColumns(
            {
                "wealth": _cumulative_growth("return_pct"),
                "benchmark_wealth": _cumulative_growth("fixed"),
            }
        )
        .select(*DECISION_KEY, "regime", "return_pct", "wealth", "benchmark_wealth")
        .withColumn("drawdown_pct", (F.try_divide("wealth", peak_wealth) - 1) * 100)
    )
