"""Queries for each model layer, from raw observations to monthly decisions."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskvane.operators import decisions, scoring, signals
from riskvane.plans import layers, quality
from riskvane.queries.dataset import AS_OF, Dataset
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage.relations import (
    CONFIG_INDICATORS,
    MARKET_PRICES,
    MONTHLY_DECISIONS,
    OBSERVATIONS,
)
from riskvane.storage.store import Store


def clean_observations(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the bronze observations view, normalising ids and dropping rows with a null date or value."""
    return layers.publish_clean_observations(
        Dataset(spark, data_dir).open(store, OBSERVATIONS)
    )


def clean_prices(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the bronze prices view, normalising tickers and keeping rows with a date and a positive close."""
    return layers.publish_clean_prices(
        Dataset(spark, data_dir).open(store, MARKET_PRICES)
    )


def monthly_signals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the silver view: three years of monthly means with their changes and a rolling mean."""
    view = layers.publish_views(
        Dataset(spark, data_dir).open(store, OBSERVATIONS), as_of, rules=rules
    )
    return view.orderBy("indicator_id", "month")


def monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all monthly means of each series with the lagged means used for comparison."""
    return signals.monthly_history(Dataset(spark, data_dir).means())


def risk_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the monthly score, from -2 to +1, for every active config row."""
    dataset = Dataset(spark, data_dir)
    return scoring.risk_scores(
        dataset.signals(as_of, rules), dataset.table("config_indicators"), rules
    )


def monthly_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the gold table and return its mean score, category scores and headline metrics, latest month first."""
    store = Dataset(spark, data_dir).open(store, OBSERVATIONS, CONFIG_INDICATORS)
    layers.publish_views(store, as_of, rules=rules)
    return decisions.sort_by_month_desc(
        layers.publish_scorecard(store, as_of, rules=rules)
    )


def monthly_decisions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the decisions table and return its regime, confidence and rationale, latest month first."""
    store = Dataset(spark, data_dir).open(store, OBSERVATIONS, CONFIG_INDICATORS)
    return decisions.sort_by_month_desc(
        layers.publish_layers(store, as_of, rules=rules)
    )


def latest_decisions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the decisions table and return its three most recent rows."""
    store = Dataset(spark, data_dir).open(store, OBSERVATIONS, CONFIG_INDICATORS)
    layers.publish_layers(store, as_of, rules=rules)
    return decisions.get_latest_decisions(store.read(MONTHLY_DECISIONS))


def five_year_decisions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill five years of decisions by removing the three-year limit on the signals."""
    return decisions.sort_by_month_desc(
        Dataset(spark, data_dir).decisions(as_of, replace(rules, signal_months=None))
    )


def publish_layers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish all five models and describe each as registered in the catalog."""
    store = Dataset(spark, data_dir).open(
        store, OBSERVATIONS, MARKET_PRICES, CONFIG_INDICATORS
    )
    layers.publish_layers(store, as_of, rules=rules)
    return layers.describe_layers(store)


def data_dictionary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish all five models and list each column with its description, checks and null count."""
    store = Dataset(spark, data_dir).open(
        store, OBSERVATIONS, MARKET_PRICES, CONFIG_INDICATORS
    )
    layers.publish_layers(store, as_of, rules=rules)
    return quality.data_dictionary(store)
