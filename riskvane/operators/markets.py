"""Market prices: monthly returns, OHLC bars, risk metrics and relationships with the indicators."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskvane.functions.dates import month_start, utc_date
from riskvane.functions.expressions import over_month_range, pct_change
from riskvane.functions.statistics import correlation
from riskvane.operators.joins import lookup_join
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage.scratch import materialize


def build_price_bars(prices: DataFrame) -> DataFrame:
    """Build monthly OHLC bars per ticker from a batch or stream of finite prices.

    Quotes are ordered by date, then load time, then price.
    """
    quote = F.struct("price_date", "loaded_at", "close_price")
    return (
        prices.filter("ticker IS NOT NULL")
        .groupBy("ticker", month_start("price_date").alias("month"))
        .agg(
            F.min(quote)["close_price"].alias("open_price"),
            F.max("close_price").alias("high_price"),
            F.min("close_price").alias("low_price"),
            F.max(quote)["close_price"].alias("close_price"),
            F.count("*").alias("quote_count"),
        )
    )


def monthly_returns(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute each active ticker's month-end close and its return relative to the previous calendar month."""
    month_window = Window.partitionBy("ticker").orderBy("month")
    is_consecutive = F.add_months(F.lag("month").over(month_window), 1) == F.col(
        "month"
    )
    return (
        build_price_bars(prices)
        .withColumn(
            "previous_close",
            F.when(is_consecutive, F.lag("close_price").over(month_window)),
        )
        .join(tickers.filter("is_active").select("ticker").distinct(), "ticker")
        .selectExpr(
            "ticker",
            "month",
            "close_price AS month_close",
            f"{pct_change('close_price', 'previous_close')} AS return_pct",
        )
    )


def ticker_risk(returns: DataFrame, min_returns: int = 6) -> DataFrame:
    """Compute drawdown from the running peak and annualised volatility over a rolling twelve calendar months."""
    cumulative_window = Window.partitionBy("ticker").orderBy("month")
    has_min_returns = (
        F.expr(over_month_range("count(return_pct)", -11, 0, key="ticker"))
        >= min_returns
    )
    volatility = F.expr(
        over_month_range("stddev_samp(return_pct)", -11, 0, key="ticker")
    ) * math.sqrt(12)
    return (
        returns.withColumn("peak_close", F.max("month_close").over(cumulative_window))
        .withColumn("drawdown_pct", F.expr(pct_change("month_close", "peak_close")))
        .select(
            "ticker",
            "month",
            "peak_close",
            "drawdown_pct",
            F.min("drawdown_pct").over(cumulative_window).alias("worst_drawdown_pct"),
            F.when(has_min_returns, volatility).alias("volatility_pct"),
        )
    )


def _join_asset_classes(returns: DataFrame, tickers: DataFrame) -> DataFrame:
    """Join each return to every asset class of its ticker, shifting `month` back by one."""
    asset_classes = (
        tickers.filter("is_active AND asset_class IS NOT NULL")
        .select("ticker", "asset_class")
        .distinct()
    )
    return (
        returns.filter("return_pct IS NOT NULL")
        .withColumn("month", F.add_months("month", -1))
        .join(asset_classes, "ticker")
    )


def compute_asset_class_returns(returns: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute the mean return per asset class and month as `class_return`."""
    return_month = F.add_months("month", 1).alias("month")
    by_class = _join_asset_classes(returns, tickers).groupBy(
        return_month, "asset_class"
    )
    return by_class.agg(F.avg("return_pct").alias("class_return"))


def returns_by_regime(
    returns: DataFrame, tickers: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Summarise next-month returns by asset class and regime."""
    # Safe to broadcast: there is one decision per month regardless of data volume.
    regimes = F.broadcast(decisions.select("month", "regime"))
    return (
        _join_asset_classes(returns, tickers)
        .join(regimes, "month")
        .groupBy("asset_class", "regime")
        .agg(
            F.count("*").alias("return_count"),
            F.count_distinct("ticker").alias("ticker_count"),
            F.avg("return_pct").alias("mean_return_pct"),
            F.stddev_samp("return_pct").alias("stddev_return_pct"),
            (F.count_if(F.col("return_pct") > 0) / F.count("*")).alias(
                "positive_share"
            ),
        )
    )


def indicator_asset_correlation(
    history: DataFrame, returns: DataFrame, tickers: DataFrame, min_pairs: int = 24
) -> DataFrame:
    """Correlate each series' monthly change with every asset class's mean return a month later."""
    forward_returns = materialize(
        compute_asset_class_returns(returns, tickers).withColumn(
            "month", F.add_months("month", -1)
        )
    )
    changes = history.filter("mom_change_pct IS NOT NULL").select(
        "indicator_id", "month", "mom_change_pct"
    )
    return (
        lookup_join(changes, forward_returns, ["month"])
        .groupBy("indicator_id", "asset_class")
        .agg(
            F.count("*").alias("pair_count"),
            correlation("mom_change_pct", "class_return").alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def _build_daily_snapshots(
    measurements: DataFrame, price_dates: DataFrame, series_ids: list[str]
) -> DataFrame:
    """For each `price_date`, map each series to its latest observation available at the start of that day."""
    available_from = F.greatest(
        F.date_add(utc_date("loaded_at"), 1), "observation_date"
    )
    observations = measurements.filter(
        F.col("indicator_id").isin(series_ids) & F.isnotnull("loaded_at")
    ).select(
        "indicator_id",
        available_from.alias("price_date"),
        F.struct("observation_date", "loaded_at", "value").alias("figure"),
    )
    date_spine = price_dates.withColumn("indicator_id", F.explode(F.lit(series_ids)))
    return (
        observations.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("indicator_id", "price_date")
        .agg(F.max("figure").alias("figure"))
        .withColumn(
            "figure",
            F.max("figure").over(
                Window.partitionBy("indicator_id").orderBy("price_date")
            ),
        )
        .groupBy("price_date")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("indicator_id", "figure"))
            ).alias("known")
        )
    )


def prices_with_known_indicators(
    prices: DataFrame, measurements: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each price to the unemployment rate and credit spread available as of its date.

    The as-of lookup is computed once per calendar day, which bounds the broadcast size and avoids
    shuffling the prices.
    """
    series_ids = [rules.unemployment_id, rules.credit_spread_id]
    snapshots = _build_daily_snapshots(
        measurements, prices.select("price_date").distinct(), series_ids
    )
    unemployment, spread = (F.col("known")[series_id] for series_id in series_ids)
    return prices.join(F.broadcast(snapshots), "price_date", "left").select(
        "ticker",
        "price_date",
        "close_price",
        unemployment["observation_date"].alias("unemployment_date"),
        unemployment["value"].alias("unemployment_rate"),
        spread["observation_date"].alias("spread_date"),
        spread["value"].alias("credit_spread"),
    )
