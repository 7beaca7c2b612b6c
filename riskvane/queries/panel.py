"""Panel data analysis across all series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskvane.models import clusters, early_warning, factor, nowcast, similarity
from riskvane.operators import mirrors, series_statistics
from riskvane.queries.dataset import AS_OF, Dataset
from riskvane.rules import DEFAULT_RULES, Rules


def lead_lag_screen(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Correlate each series' year-over-year change with that of unemployment, at leads of up to a year."""
    return series_statistics.lead_lag_screen(
        Dataset(spark, data_dir).history(), rules.unemployment_id
    )


def correlated_series_pairs(
    spark: SparkSession, data_dir: str, first_month: date = date(2021, 12, 1)
) -> DataFrame:
    """Find redundant series pairs whose 36 monthly changes after `first_month` are highly correlated."""
    return similarity.correlated_series_pairs(
        Dataset(spark, data_dir).measurements(), first_month
    )


def mirror_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series that republish or continue one another, so they can be deduplicated."""
    return mirrors.find_mirror_series_groups(Dataset(spark, data_dir).means())


def common_factor(
    spark: SparkSession, data_dir: str, first_month: date = date(2022, 1, 1)
) -> DataFrame:
    """Compute the common factor that best explains all series over three years."""
    return factor.compute_common_factor(
        Dataset(spark, data_dir).measurements(), first_month
    )


def series_clusters(
    spark: SparkSession, data_dir: str, first_month: date = date(2022, 1, 1)
) -> DataFrame:
    """Group series into six clusters by three-year trajectory, for comparison with their configured categories."""
    return clusters.cluster_series(Dataset(spark, data_dir).measurements(), first_month)


def score_risk_model(
    spark: SparkSession, data_dir: str, first_month: date = date(2023, 1, 1)
) -> DataFrame:
    """Return each series' predicted probability of a negative score three months ahead, with the actual outcome."""
    dataset = Dataset(spark, data_dir)
    return early_warning.score_risk_model(
        dataset.means(), dataset.table("config_indicators"), first_month
    )


def downturn_probability(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    first_month: date = date(2022, 1, 1),
) -> DataFrame:
    """Predict the downturn probability for each month up to `as_of`, training on labels before `first_month`."""
    dataset = Dataset(spark, data_dir)
    config = dataset.table("config_indicators")
    labels = dataset.table("downturn_labels")
    return early_warning.downturn_probability(
        dataset.means(), config, labels, first_month, as_of
    )


def nowcast_missing_series(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return month-end nowcasts of observations that were not yet published, with their final values."""
    measurements = Dataset(spark, data_dir).measurements()
    return nowcast.nowcast_missing_series(
        measurements, date(year, 1, 1), date(year, 12, 1)
    )
