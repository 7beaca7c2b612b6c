"""Data quality checks and profiling queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskvane.operators import checks, outliers, profiling
from riskvane.operators.clean import clean_prices
from riskvane.plans.layers import publish_layers
from riskvane.plans.quality import check_layers
from riskvane.queries.dataset import AS_OF, Dataset
from riskvane.rules import (
    CATEGORIES,
    DEFAULT_RULES,
    INTERPRETATIONS,
    PROVIDER_SOURCE,
    Rules,
)
from riskvane.storage.relations import CONFIG_INDICATORS, OBSERVATIONS
from riskvane.storage.store import Store


def quality_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the layers and return the results of the twelve standard data quality checks."""
    store = Dataset(spark, data_dir).open(store, OBSERVATIONS, CONFIG_INDICATORS)
    publish_layers(store, as_of, rules=rules)
    return check_layers(store).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one violation for each null ID, date or value in the raw observations."""
    observations = Dataset(spark, data_dir).table("observations")
    return checks.find_null_violations(
        observations, ["indicator_id", "observation_date", "value"]
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the cleaned data and config tables, where they bias means and weights."""
    dataset = Dataset(spark, data_dir)

    def find_duplicates(
        df: DataFrame, key_col: str, date_col: str | None = None
    ) -> DataFrame:
        duplicates = checks.find_duplicate_keys(
            df, [key_col, date_col] if date_col else [key_col]
        )
        return duplicates.selectExpr(
            f"{key_col} AS key_id",
            f"{date_col or 'date(NULL)'} AS key_date",
            "row_count",
        )

    return checks.union_by_relation(
        {
            "clean_observations": find_duplicates(
                dataset.cleaned(), "indicator_id", "observation_date"
            ),
            "clean_prices": find_duplicates(
                clean_prices(dataset.table("market_prices")), "ticker", "price_date"
            ),
            "config_indicators": find_duplicates(
                dataset.table("config_indicators"), "indicator_id"
            ),
            "config_tickers": find_duplicates(
                dataset.table("config_tickers"), "ticker"
            ),
        }
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown interpretations (scored as zero), categories with no scorecard column, and non-provider sources."""
    dataset = Dataset(spark, data_dir)
    config = dataset.table("config_indicators")
    config_errors = [
        checks.find_unaccepted_values(config, "interpretation", INTERPRETATIONS),
        checks.find_unaccepted_values(config, "category", CATEGORIES),
    ]
    source_errors = checks.find_unaccepted_values(
        dataset.table("observations"), "source", [PROVIDER_SOURCE]
    )
    return checks.union_by_relation(
        {
            "config_indicators": checks.union_all(config_errors),
            "observations": source_errors,
        }
    )


def config_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which series are scored, which are dropped for having no active config row, and which have no data."""
    dataset = Dataset(spark, data_dir)
    return profiling.compute_config_coverage(
        dataset.cleaned(), dataset.table("config_indicators")
    )


def misspelt_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that differ from a series ID only by case or padding, and suggest the likely match."""
    dataset = Dataset(spark, data_dir)
    return profiling.misspelt_ids(
        dataset.cleaned(),
        dataset.table("config_indicators"),
        dataset.table("watchlist_members"),
    )


def series_freshness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the date range and frequency of each series, and whether it is stale."""
    return profiling.series_freshness(Dataset(spark, data_dir).measurements(), as_of)


def publication_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' typical and maximum lag in days from the start of a month to its first delivered value."""
    return profiling.publication_lags(Dataset(spark, data_dir).measurements())


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing months, which make a 12-row lag span more than a year."""
    return profiling.series_gaps(Dataset(spark, data_dir).means())


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to the series median, such as values with a misplaced decimal point."""
    return outliers.value_outliers(Dataset(spark, data_dir).measurements())


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations that conflict across sources, with the sources of the minimum and maximum values."""
    return profiling.source_disagreement(Dataset(spark, data_dir).measurements())


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's distinct series count per month, per year and overall."""
    return profiling.estimate_series_counts(Dataset(spark, data_dir).cleaned())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 20 observations per source and year to verify against the publisher."""
    return profiling.audit_sample(Dataset(spark, data_dir).measurements())
