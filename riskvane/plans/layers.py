"""Publish the five models: bronze and silver as views, gold and decisions as tables."""

from dataclasses import asdict
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskvane.functions.dates import resolve_run_timestamp
from riskvane.operators.checks import union_by_relation
from riskvane.operators.clean import CLEAN_OBSERVATIONS_VIEW, CLEAN_PRICES_VIEW
from riskvane.operators.decisions import monthly_decisions
from riskvane.operators.scoring import monthly_scorecard, compute_weighted_scores
from riskvane.operators.signals import build_monthly_signals_sql
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage import relations
from riskvane.storage.store import Store

# Maps each model to its date column.
MODEL_DATE_COLUMNS = {
    relations.CLEAN_OBSERVATIONS: "observation_date",
    relations.CLEAN_PRICES: "price_date",
    relations.MONTHLY_SIGNALS: "month",
    relations.MONTHLY_SCORECARD: "month",
    relations.MONTHLY_DECISIONS: "month",
}


class Publication(NamedTuple):
    """A store with its models registered in the catalog, plus the as-of date and rules used to publish them."""

    store: Store
    as_of: date
    rules: Rules


def publish_clean_observations(store: Store) -> DataFrame:
    """Publish the bronze view of the raw observations."""
    return store.publish_view(
        relations.CLEAN_OBSERVATIONS, CLEAN_OBSERVATIONS_VIEW, relations.OBSERVATIONS
    )


def publish_clean_prices(store: Store) -> DataFrame:
    """Publish the bronze view of the raw prices."""
    return store.publish_view(
        relations.CLEAN_PRICES, CLEAN_PRICES_VIEW, relations.MARKET_PRICES
    )


def publish_views(
    store: Store, as_of: date, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the bronze and silver views, and return the signals. Prices are optional."""
    publish_clean_observations(store)
    if store.has(relations.MARKET_PRICES):
        publish_clean_prices(store)
    return store.publish_view(
        relations.MONTHLY_SIGNALS,
        build_monthly_signals_sql(as_of, rules),
        relations.CLEAN_OBSERVATIONS,
    )


def replace_scorecard(
    store: Store, scorecard: DataFrame, as_of: date, rules: Rules
) -> DataFrame:
    """Overwrite the gold table and save the run metadata that `register_published_models` needs."""
    run_metadata = {
        "as_of": as_of.isoformat(),
        "rules": asdict(rules),
        "adopted": store.adopted,
    }
    return store.replace(relations.MONTHLY_SCORECARD, scorecard, note=run_metadata)


def publish_scorecard(
    store: Store,
    as_of: date,
    *,
    run_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the gold table from the published signals and the stored configuration."""
    signals = store.read(relations.MONTHLY_SIGNALS)
    config = store.read(relations.CONFIG_INDICATORS)
    scorecard = monthly_scorecard(
        compute_weighted_scores(signals, config, rules), run_at, rules
    )
    return replace_scorecard(store, scorecard, as_of, rules)


def publish_decisions(
    store: Store,
    as_of: date,
    *,
    run_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the decisions table from the stored gold table."""
    decisions = monthly_decisions(
        store.read(relations.MONTHLY_SCORECARD), as_of, run_at, rules
    )
    return store.replace(relations.MONTHLY_DECISIONS, decisions)


def publish_layers(
    store: Store,
    as_of: date,
    *,
    run_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish every model from the raw layer with the same as-of date and run timestamp; return the decisions."""
    run_at = resolve_run_timestamp(run_at)
    publish_views(store, as_of, rules=rules)
    publish_scorecard(store, as_of, run_at=run_at, rules=rules)
    return publish_decisions(store, as_of, run_at=run_at, rules=rules)


def register_published_models(store: Store) -> Publication:
    """Re-register the published models, recreating the views with their original as-of date and rules.

    No table is rebuilt or changed.
    """
    run_metadata = store.note(relations.MONTHLY_SCORECARD)
    if run_metadata is None:
        raise LookupError(
            f"No published run is recorded in {store.location}; publish the layers first."
        )
    for raw_table in (relations.OBSERVATIONS, relations.MARKET_PRICES):
        if raw_table.name in run_metadata["adopted"] and not store.has(raw_table):
            store.adopt(raw_table, run_metadata["adopted"][raw_table.name])
    publication = Publication(
        store, date.fromisoformat(run_metadata["as_of"]), Rules(**run_metadata["rules"])
    )
    publish_views(store, publication.as_of, rules=publication.rules)
    for table in (relations.MONTHLY_SCORECARD, relations.MONTHLY_DECISIONS):
        store.read(table)
    return publication


def open_publication(
    spark: SparkSession, location: str, *, prefix: str = ""
) -> Publication:
    """Open the published store at `location` and register its models in the given session."""
    return register_published_models(Store(spark, location, prefix=prefix))


def describe_layers(store: Store) -> DataFrame:
    """Return the layer, kind, row count and date range of each published model, as registered in the catalog."""
    summaries = {}
    for relation, date_column in MODEL_DATE_COLUMNS.items():
        if store.has(relation):
            is_view = (
                store.spark.catalog.getTable(store.name(relation)).tableType == "VIEW"
            )
            summaries[relation.name] = store.read(relation).agg(
                F.lit(relation.layer).alias("layer"),
                F.lit("view" if is_view else "table").alias("kind"),
                F.count("*").alias("row_count"),
                F.min(date_column).alias("first_date"),
                F.max(date_column).alias("last_date"),
            )
    return union_by_relation(summaries)
