"""Store the watchlist decisions and raise alerts when a regime changes."""

from datetime import date

from pyspark.sql import DataFrame

from riskvane.operators.scoring import compute_weighted_scores
from riskvane.operators.watchlists import (
    DECISION_KEY,
    find_regime_changes,
    watchlist_decisions,
)
from riskvane.plans.layers import publish_views
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage import relations
from riskvane.storage.store import Store


def publish_watchlist_decisions(
    store: Store, members: DataFrame, as_of: date, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the decisions for all watchlists from the stored observations and configuration."""
    signals = publish_views(store, as_of, rules=rules)
    scores = compute_weighted_scores(
        signals, store.read(relations.CONFIG_INDICATORS), rules
    )
    return store.replace(
        relations.WATCHLIST_DECISIONS, watchlist_decisions(scores, members, rules)
    )


def raise_regime_alerts(store: Store) -> DataFrame:
    """Insert regime changes from the stored watchlist decisions into the alerts table.

    Returns only new alerts, ready to be sent. Existing alerts are left unchanged,
    so a rerun returns no rows.
    """
    alerts_table = store.keyed(relations.REGIME_ALERTS)
    changes = find_regime_changes(store.read(relations.WATCHLIST_DECISIONS))
    return alerts_table.upsert(
        changes.join(alerts_table.read(), DECISION_KEY, "left_anti")
    )
