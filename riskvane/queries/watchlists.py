"""Decisions, alerts and memos for each portfolio manager's watchlist."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskvane.models import hidden_regimes
from riskvane.operators import memo, watchlists
from riskvane.operators.scoring import compute_weighted_scores
from riskvane.plans.watchlists import publish_watchlist_decisions, raise_regime_alerts
from riskvane.queries.dataset import AS_OF, Dataset
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage.relations import CONFIG_INDICATORS, OBSERVATIONS, REGIME_ALERTS
from riskvane.storage.store import Store


def watchlist_decisions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish and return the monthly regime and confidence of each watchlist."""
    dataset = Dataset(spark, data_dir)
    store = dataset.open(store, OBSERVATIONS, CONFIG_INDICATORS)
    return publish_watchlist_decisions(
        store, dataset.table("watchlist_members"), as_of, rules=rules
    )


def regime_change_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish and return the alerts table, with one row per watchlist regime change."""
    dataset = Dataset(spark, data_dir)
    store = dataset.open(store, OBSERVATIONS, CONFIG_INDICATORS)
    publish_watchlist_decisions(
        store, dataset.table("watchlist_members"), as_of, rules=rules
    )
    raise_regime_alerts(store)
    return store.read(REGIME_ALERTS)


def regime_spells(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find each watchlist's consecutive runs of the same regime, and the regime that followed each run."""
    dataset = Dataset(spark, data_dir)
    decisions = watchlists.watchlist_decisions(
        dataset.scores(as_of, rules), dataset.table("watchlist_members"), rules
    )
    return watchlists.regime_spells(decisions)


def watchlist_hit_rates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest each watchlist's risk-off months against the labelled downturns over the full history."""
    dataset = Dataset(spark, data_dir)
    scores = compute_weighted_scores(
        dataset.history(), dataset.table("config_indicators"), rules
    )
    return watchlists.compute_hit_rates(
        scores,
        dataset.table("watchlist_members"),
        dataset.table("downturn_labels"),
        rules,
    )


def pivotal_indicators(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find the indicators whose removal would change a watchlist's regime (leave-one-out sensitivity)."""
    dataset = Dataset(spark, data_dir)
    return watchlists.pivotal_indicators(
        dataset.scores(as_of, rules), dataset.table("watchlist_members"), rules
    )


def monthly_memo(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a text memo per watchlist and month summarizing the regime, its main drivers and any changes."""
    dataset = Dataset(spark, data_dir)
    return memo.build_monthly_memos(
        dataset.scores(as_of, rules), dataset.table("watchlist_members"), rules
    )


def latent_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer latent regimes and transition probabilities for each watchlist, without fixed thresholds."""
    dataset = Dataset(spark, data_dir)
    config = dataset.table("config_indicators")
    members = dataset.table("watchlist_members")
    return hidden_regimes.infer_latent_regimes(
        hidden_regimes.compute_watchlist_stress(dataset.history(), config, members)
    )
