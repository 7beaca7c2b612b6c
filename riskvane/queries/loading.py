"""Load configuration and provider responses, and run the end-to-end build."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskvane.operators import extract
from riskvane.operators.checks import union_by_relation
from riskvane.operators.clean import measurements
from riskvane.operators.decisions import sort_by_month_desc
from riskvane.plans import build, config, ingest, layers
from riskvane.queries.dataset import AS_OF, REFRESH_AS_OF, Dataset
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.sources.config_files import (
    INDICATOR_FORMAT,
    TICKER_FORMAT,
    parse_lines,
    get_rejected_lines,
)
from riskvane.storage.relations import (
    CONFIG_INDICATORS,
    MONTHLY_DECISIONS,
    OBSERVATIONS,
)
from riskvane.storage.scratch import materialize
from riskvane.storage.store import Store


def load_indicator_config(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load the indicator config from CSV lines into a typed table and return it."""
    dataset = Dataset(spark, data_dir)
    return config.load_indicator_config(
        dataset.open(store), dataset.table("config_lines")
    )


def load_ticker_config(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load the ticker config from CSV lines into a typed table and return it."""
    dataset = Dataset(spark, data_dir)
    return config.load_ticker_config(dataset.open(store), dataset.table("config_lines"))


def rejected_config_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid CSV lines with their rejection reasons, so they can be fixed before loading."""
    lines = Dataset(spark, data_dir).table("config_lines")
    return union_by_relation(
        {
            "config_indicators": get_rejected_lines(
                parse_lines(lines, INDICATOR_FORMAT)
            ),
            "config_tickers": get_rejected_lines(parse_lines(lines, TICKER_FORMAT)),
        }
    )


def ingest_full_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REFRESH_AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reload the raw observations from the provider responses and return them."""
    dataset = Dataset(spark, data_dir)
    store = dataset.open(store, CONFIG_INDICATORS, OBSERVATIONS)
    return ingest.run_full_refresh(
        store, dataset.table("provider_responses"), as_of, rules=rules
    )


def ingest_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REFRESH_AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report the fetch status and observation count of each active series."""
    dataset = Dataset(spark, data_dir)
    store = dataset.open(store, CONFIG_INDICATORS)
    return ingest.audit_responses(
        store, dataset.table("provider_responses"), as_of, rules=rules
    )


def refresh_diff(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REFRESH_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Dry-run the full refresh and report the dates that would be removed, added or changed per series."""
    dataset = Dataset(spark, data_dir)
    extracted = materialize(
        extract.extract_series(
            dataset.table("config_indicators"),
            dataset.table("provider_responses"),
            as_of,
            rules,
        )
    )
    current = dataset.measurements()
    refreshed = (
        measurements(extract.to_raw_observations(extracted))
        if extract.any_fetched(extracted)
        else current
    )
    return extract.refresh_diff(current, refreshed)


def initial_build(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REFRESH_AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Bootstrap a store from CSV config lines and provider responses, and return its decisions."""
    dataset = Dataset(spark, data_dir)
    lines = dataset.table("config_lines")
    responses = dataset.table("provider_responses")
    return sort_by_month_desc(
        build.initial_build(
            dataset.open(store), lines, responses, as_of, rules=rules
        ).decisions
    )


def monthly_update(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REFRESH_AS_OF,
    published_as_of: date = AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the layers if needed, refresh them from the provider responses, and report the decision changes."""
    dataset = Dataset(spark, data_dir)
    store = dataset.open(store, CONFIG_INDICATORS, OBSERVATIONS)
    if not store.has(MONTHLY_DECISIONS):
        layers.publish_layers(store, published_as_of, rules=rules)
    return build.monthly_update(
        store, dataset.table("provider_responses"), as_of, rules=rules
    )
