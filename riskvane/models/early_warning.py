"""Early-warning models that predict adverse scores per series and economy-wide downturns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskvane.functions.dates import month_from_number, month_number_of
from riskvane.functions.expressions import over_month_range, pct_change, lag_rows
from riskvane.functions.scoring import risk_direction
from riskvane.models.logistic import fit_logistic_regression
from riskvane.operators.scoring import get_active_listings, compute_weighted_scores
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage.scratch import materialize
from riskvane.storage.sizing import sized_for

HORIZON_MONTHS = 3
_CHANGE_COLUMNS = ("yoy_change_pct", "standstill_change_pct", "qoq_change_pct")
_BREADTH_LAGS = (3, 6, 12)


def _signed_log_scale(change: Column) -> Column:
    """Apply a signed log1p transform to a percent change, mapping null and non-finite values to 0."""
    return F.when(
        F.abs(change) < float("inf"), F.signum(change) * F.log1p(F.abs(change))
    ).otherwise(0.0)


def _build_warning_features(means: DataFrame) -> DataFrame:
    """Compute YoY and QoQ changes, and the YoY change at the horizon if the value stays constant."""
    recent_row_count = over_month_range("count(*)", 1 - HORIZON_MONTHS, 0)
    lagged_values = ", ".join(
        lag_rows("current_value", 12 - offset)
        for offset in range(1, HORIZON_MONTHS + 1)
    )
    horizon_baseline = f"element_at(array({lagged_values}), int({recent_row_count}))"
    return means.selectExpr(
        "indicator_id",
        "month",
        f"{pct_change('current_value', lag_rows('current_value', 12))} AS yoy_change_pct",
        f"{pct_change('current_value', lag_rows('current_value', 3))} AS qoq_change_pct",
        f"{pct_change('current_value', horizon_baseline)} AS standstill_change_pct",
    )


def score_risk_model(
    means: DataFrame,
    config: DataFrame,
    predict_from: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each series' probability of a negative score three months ahead, with the actual outcome.

    Predictions start at `predict_from`. A single model is trained across all series, on examples whose
    outcome was known before that date. A series with several listings uses the worst of them.
    """
    direction = risk_direction(F.col("interpretation"))
    examples = (
        compute_weighted_scores(_build_warning_features(means), config, rules)
        .filter("yoy_change_pct IS NOT NULL")
        .groupBy("indicator_id", "month")
        .agg(
            (F.min("risk_score") < 0).cast("int").alias("adverse_now"),
            (F.count(direction) == 0).cast("int").alias("undirected"),
            *(
                _signed_log_scale(F.max(direction * F.col(name))).alias(name)
                for name in _CHANGE_COLUMNS
            ),
        )
        .withColumn(
            "outcome",
            F.expr(
                over_month_range("max(adverse_now)", HORIZON_MONTHS, HORIZON_MONTHS)
            ),
        )
        .filter("outcome IS NOT NULL")
    )
    with sized_for(examples):
        examples = materialize(examples)
    training = examples.filter(
        F.col("month") < F.add_months(F.lit(predict_from), -HORIZON_MONTHS)
    )
    probability = fit_logistic_regression(
        training, ["adverse_now", "undirected", *_CHANGE_COLUMNS], "outcome"
    )
    return examples.filter(F.col("month") >= predict_from).select(
        "indicator_id", "month", probability.alias("probability"), "outcome"
    )


def _compute_breadth(means: DataFrame, config: DataFrame) -> DataFrame:
    """Compute the fraction of listings that worsened minus the fraction that improved, per month and lag."""
    change_signs = means.selectExpr(
        "indicator_id",
        "month",
        *(
            f"signum(current_value - {lag_rows('current_value', lag)}) AS move{lag}"
            for lag in _BREADTH_LAGS
        ),
    )
    direction = risk_direction(F.col("interpretation"))
    return (
        change_signs.join(get_active_listings(config), "indicator_id")
        .groupBy("month")
        .agg(
            *(
                F.avg(direction * F.col(f"move{lag}")).alias(f"breadth{lag}")
                for lag in _BREADTH_LAGS
            )
        )
    )


def downturn_probability(
    means: DataFrame,
    config: DataFrame,
    labels: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Predict the downturn probability for each month in the range, training on labels before `first_month`.

    The features are the breadth of deterioration across active series over 3, 6 and 12 observed months.
    """
    features = [f"breadth{lag}" for lag in _BREADTH_LAGS]
    breadth = materialize(_compute_breadth(means, config))
    monthly_labels = labels.selectExpr("label_month AS month", "downturn")
    training = breadth.join(
        monthly_labels.filter(F.col("month") < first_month), "month"
    ).dropna(subset=features)
    probability = fit_logistic_regression(training, features, "downturn")

    month_numbers = means.sparkSession.range(
        month_number_of(first_month), month_number_of(last_month) + 1, 1, 1
    )
    return (
        month_numbers.select(month_from_number(F.col("id").cast("int")).alias("month"))
        .join(breadth, "month", "left")
        .fillna(0.0, features)
        .join(monthly_labels, "month", "left")
        .select("month", probability.alias("probability"), "downturn")
    )
