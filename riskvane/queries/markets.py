"""Queries on market prices and their relationship to the indicators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskvane.models import regression
from riskvane.operators import backtest, markets
from riskvane.operators.clean import filter_finite_prices
from riskvane.queries.dataset import AS_OF, Dataset
from riskvane.rules import DEFAULT_RULES, Rules


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end closes and monthly returns for the active tickers."""
    return Dataset(spark, data_dir).returns()


def returns_by_regime(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate next-month returns by regime and asset class."""
    dataset = Dataset(spark, data_dir)
    return markets.returns_by_regime(
        dataset.returns(),
        dataset.table("config_tickers"),
        dataset.decisions(as_of, rules),
    )


def ticker_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drawdown and trailing volatility for each active ticker by month."""
    return markets.ticker_risk(Dataset(spark, data_dir).returns())


def prices_with_known_indicators(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each price to the unemployment rate and credit spread known on its date, avoiding look-ahead bias."""
    dataset = Dataset(spark, data_dir)
    prices = filter_finite_prices(dataset.table("market_prices"))
    return markets.prices_with_known_indicators(prices, dataset.measurements(), rules)


def indicator_asset_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' monthly change with the next month's return of each asset class."""
    dataset = Dataset(spark, data_dir)
    return markets.indicator_asset_correlation(
        dataset.history(), dataset.returns(), dataset.table("config_tickers")
    )


def ticker_indicator_betas(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each ticker's sensitivity to unemployment, consumer prices and the credit spread."""
    dataset = Dataset(spark, data_dir)
    return regression.ticker_indicator_betas(
        dataset.returns(), dataset.history(), rules=rules
    )


def regime_backtest(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2020, 7, 1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backtest the returns from following each watchlist's regime decisions, using only point-in-time data."""
    dataset = Dataset(spark, data_dir)
    config = dataset.table("config_indicators")
    members = dataset.table("watchlist_members")
    returns = markets.compute_asset_class_returns(
        dataset.returns(), dataset.table("config_tickers")
    )
    return backtest.regime_backtest(
        dataset.measurements(), config, members, returns, first_month, rules
    )
