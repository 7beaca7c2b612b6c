"""Backfills for the streaming jobs: replay an input table in micro-batches and return the sink table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskvane.operators.decisions import sort_by_month_desc
from riskvane.queries.dataset import AS_OF, REFRESH_AS_OF, Dataset
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage import relations, sizing
from riskvane.storage.store import Store
from riskvane.streaming import observations, prices, replies, revisions, runner


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REFRESH_AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest provider responses as they arrive and return the observations. Failed series keep their history."""
    dataset = Dataset(spark, data_dir)
    store = dataset.open(store)
    config = dataset.table("config_indicators")
    existing = dataset.table("observations")
    response_stream = dataset.stream("provider_responses", store)
    with sizing.sized_for(dataset.table("provider_responses")):
        replies.start_ingest(
            response_stream, config, existing, store, as_of, rules=rules
        ).awaitTermination()
    return replies.read_live_observations(store)


def stream_clean_observations(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Clean the observation stream into the bronze table, quarantining invalid rows in a separate table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.open(store)
    runner.await_all(
        observations.start_cleaning(dataset.stream("observations", store), store)
    )
    return store.read(relations.STREAMED_OBSERVATIONS)


def stream_monthly_means(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Update the monthly means from the observation stream, including arbitrarily late data."""
    dataset = Dataset(spark, data_dir)
    store = dataset.open(store)
    observations.start_monthly_means(
        dataset.stream("observations", store), store
    ).awaitTermination()
    return store.read(relations.LIVE_MONTHLY_MEANS)


def stream_decisions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update the monthly decisions after each micro-batch of observations."""
    dataset = Dataset(spark, data_dir)
    store = dataset.open(store)
    config = dataset.table("config_indicators")
    observation_stream = dataset.stream("observations", store)
    observations.start_decisions(
        observation_stream, config, store, as_of, rules=rules
    ).awaitTermination()
    return sort_by_month_desc(store.read(relations.MONTHLY_DECISIONS))


def stream_current_values(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Track the latest value of each series, excluding withdrawn observations."""
    dataset = Dataset(spark, data_dir)
    store = dataset.open(store)
    revisions.start_current_values(
        dataset.stream("revisions", store), store
    ).awaitTermination()
    return store.read(relations.CURRENT_VALUES)


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Emit alerts for revisions larger than 10%, even when releases arrive out of order."""
    dataset = Dataset(spark, data_dir)
    store = dataset.open(store)
    revisions.start_revision_alerts(
        dataset.stream("revisions", store), store
    ).awaitTermination()
    return store.read(relations.REVISION_ALERTS)


def stream_release_delays(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Aggregate daily volume, redelivery and latency metrics for the revision feed."""
    dataset = Dataset(spark, data_dir)
    store = dataset.open(store)
    revisions.start_release_delays(
        dataset.stream("revisions", store), store
    ).awaitTermination()
    return store.read(relations.RELEASE_DELAYS)


def stream_price_bars(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Build monthly OHLC bars for each ticker from a stream of raw quotes."""
    dataset = Dataset(spark, data_dir)
    store = dataset.open(store)
    prices.start_price_bars(
        dataset.stream("market_prices", store), store
    ).awaitTermination()
    return store.read(relations.LIVE_PRICE_BARS)
