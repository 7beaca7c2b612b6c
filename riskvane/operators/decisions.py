"""Decision layer: assign a regime, a confidence level and a rationale to each month."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskvane.functions.dates import resolve_run_timestamp
from riskvane.functions.scoring import confidence, regime
from riskvane.rules import DEFAULT_RULES, Rules

# Rationale template. The placeholders after the average score map to the columns below, in order.
RATIONALE_FORMAT = (
    "Regime: %s | Avg Score: %.2f | Growth: %.2f | Inflation: %.2f | Credit: %.2f"
    " | Unemployment: %.2f%% | Credit Spread: %.2fbps"
)
_CATEGORY_SCORE_COLUMNS = ("growth_score", "inflation_score", "credit_score")
_HEADLINE_COLUMNS = ("unemployment_rate", "credit_spread")


def _format_rationale(regime_label: Column) -> Column:
    """Format the rationale, showing null category scores as zero. Return null if either headline metric is null."""
    category_scores = [F.coalesce(name, F.lit(0.0)) for name in _CATEGORY_SCORE_COLUMNS]
    text = F.format_string(
        RATIONALE_FORMAT,
        regime_label,
        "avg_risk_score",
        *category_scores,
        *_HEADLINE_COLUMNS,
    )
    return F.when(F.isnotnull("unemployment_rate") & F.isnotnull("credit_spread"), text)


def monthly_decisions(
    scorecard: DataFrame,
    as_of: date,
    run_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a decision for each recent month of a scorecard, based on its rounded mean score."""
    score = F.col("avg_risk_score")
    return scorecard.filter(
        F.col("month") >= F.add_months(F.lit(as_of), -rules.decision_months)
    ).select(
        "month",
        regime(score, rules).alias("regime"),
        confidence(score, rules).alias("confidence"),
        score,
        *_CATEGORY_SCORE_COLUMNS,
        *_HEADLINE_COLUMNS,
        _format_rationale(regime(score, rules)).alias("rationale"),
        F.lit(resolve_run_timestamp(run_at)).alias("decision_timestamp"),
    )


def sort_by_month_desc(df: DataFrame) -> DataFrame:
    """Sort by month, latest first."""
    return df.orderBy(F.desc("month"))


def get_latest_decisions(decisions: DataFrame, limit: int = 3) -> DataFrame:
    """Return the latest `limit` decisions with their confidence and rationale."""
    return (
        sort_by_month_desc(decisions)
        .select("month", "regime", "confidence", "rationale")
        .limit(limit)
    )


def diff_decisions(old_decisions: DataFrame, new_decisions: DataFrame) -> DataFrame:
    """Compare two versions of the decisions, marking each month as added, dropped, restated or same."""
    before = old_decisions.selectExpr(
        "month", "regime AS old_regime", "avg_risk_score AS old_score"
    )
    after = new_decisions.selectExpr(
        "month",
        "regime AS new_regime",
        "confidence AS new_confidence",
        "avg_risk_score AS new_score",
        "rationale AS new_rationale",
    )
    change_type = (
        F.when(F.isnull("old_regime"), "added")
        .when(F.isnull("new_regime"), "dropped")
        .when(F.col("old_regime") != F.col("new_regime"), "restated")
        .otherwise("same")
    )
    return before.join(after, "month", "full").withColumn("change", change_type)
