"""Explainability and sensitivity analysis for the monthly decisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskvane.models import analogs
from riskvane.operators import explain, vintages
from riskvane.operators.scoring import (
    risk_scores,
    compute_weighted_scores,
    compute_worst_scores,
)
from riskvane.queries.dataset import AS_OF, Dataset
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.sources.config_files import (
    INDICATOR_FORMAT,
    get_accepted_rows,
    parse_lines,
)


def decision_drivers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the five series with the largest adverse moves per month and category."""
    return explain.decision_drivers(Dataset(spark, data_dir).scores(as_of, rules))


def decision_lineage(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the lineage of each decision: input row counts, sources and loads."""
    dataset = Dataset(spark, data_dir)
    return explain.decision_lineage(
        dataset.measurements(), dataset.table("config_indicators"), as_of, rules
    )


def decision_caveats(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report each decision's reliance on missing or misleading year-over-year changes, and its regime without them."""
    dataset = Dataset(spark, data_dir)
    return explain.decision_caveats(
        dataset.means(), dataset.table("config_indicators"), as_of, rules
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the decisions under three lags and five threshold bands with the baseline."""
    return explain.threshold_sweep(
        Dataset(spark, data_dir).scores(as_of, rules), rules=rules
    )


def config_change_impact(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Show how the proposed indicator config would change past decisions."""
    dataset = Dataset(spark, data_dir)
    proposed_config = get_accepted_rows(
        parse_lines(dataset.table("config_lines"), INDICATOR_FORMAT), INDICATOR_FORMAT
    )
    return explain.config_change_impact(
        dataset.signals(as_of, rules),
        dataset.table("config_indicators"),
        proposed_config,
        rules,
    )


def point_in_time_decisions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each decision as of three consecutive monthly runs, and whether later data changed it."""
    dataset = Dataset(spark, data_dir)
    return vintages.point_in_time_decisions(
        dataset.measurements(), dataset.table("config_indicators"), as_of, rules=rules
    )


def category_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Roll up each category's risk level and breadth by month, quarter, year and overall."""
    return explain.category_rollup(Dataset(spark, data_dir).scores(as_of, rules))


def score_transitions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute month-to-month score transition probabilities per category."""
    return explain.score_transitions(Dataset(spark, data_dir).scores(as_of, rules))


def approx_change_quantiles(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate quantiles of year-over-year changes per month and category, to assess the threshold bands."""
    dataset = Dataset(spark, data_dir)
    scores = risk_scores(
        dataset.signals(as_of, rules), dataset.table("config_indicators"), rules
    )
    return explain.approx_change_quantiles(scores)


def analog_months(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each month, find the three earlier months with the most similar scores."""
    dataset = Dataset(spark, data_dir)
    scores = compute_weighted_scores(
        dataset.history(), dataset.table("config_indicators"), rules
    )
    return analogs.analog_months(compute_worst_scores(scores))
