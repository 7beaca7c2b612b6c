"""Compute decisions in bulk for portfolio managers' watchlists of series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskvane.functions.scoring import confidence, regime, round_ratio
from riskvane.operators.joins import hot_keys, salted_join
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage.scratch import materialize_if_large
from riskvane.storage.sizing import estimate_task_count

DECISION_KEY = ["watchlist_id", "month"]


def watchlist_window():
    """Return a window partitioned by watchlist and ordered by month ascending."""
    return Window.partitionBy("watchlist_id").orderBy("month")


def join_watchlist_members(
    members: DataFrame, monthly_metrics: DataFrame, *, single_pass: bool = False
) -> DataFrame:
    """Join each series' monthly rows to every watchlist that contains it, salting hot keys to reduce skew."""
    distinct_members = (
        members.select("watchlist_id", "indicator_id").dropna().distinct()
    )
    return salted_join(
        distinct_members,
        monthly_metrics,
        ["indicator_id"],
        single_pass=single_pass,
        tasks=estimate_task_count(monthly_metrics),
    )


def compute_series_points(scores: DataFrame) -> DataFrame:
    """Sum the weighted score (`points`) and `weight` across all listings, per series and month."""
    return scores.groupBy("indicator_id", "month").agg(
        F.sum(F.col("risk_score") * F.col("weight")).alias("points"),
        F.sum("weight").alias("weight"),
        F.max("yoy_change_pct").alias("yoy_change_pct"),
    )


def decision_aggregates(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Return the aggregate expressions that derive a watchlist's decision from `compute_series_points` output."""
    score = round_ratio(F.sum("points"), F.sum("weight"))
    return [
        F.count("*").alias("indicator_count"),
        score.alias("avg_risk_score"),
        regime(score, rules).alias("regime"),
        confidence(score, rules).alias("confidence"),
    ]


def watchlist_decisions(
    scores: DataFrame,
    members: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    single_pass: bool = False
) -> DataFrame:
    """Compute the mean score, regime and confidence per watchlist and month.

    Use `single_pass` when the scores are more expensive to recompute than to shuffle; see `salted_join`.
    """
    contributions = join_watchlist_members(
        members, compute_series_points(scores), single_pass=single_pass
    )
    return contributions.groupBy(DECISION_KEY).agg(*decision_aggregates(rules))


def find_regime_changes(decisions: DataFrame) -> DataFrame:
    """Find decisions whose regime differs from the watchlist's previous decision, even across gaps."""
    return decisions.select(
        *DECISION_KEY,
        F.lag("month").over(watchlist_window()).alias("previous_month"),
        F.lag("regime").over(watchlist_window()).alias("previous_regime"),
        "regime",
        "confidence",
        "avg_risk_score",
    ).filter("regime != previous_regime")


def regime_spells(decisions: DataFrame) -> DataFrame:
    """Find each watchlist's periods of consecutive calendar months in the same regime (gaps and islands)."""
    month_window = watchlist_window()

    def get_adjacent_regime(offset: int) -> Column:
        is_adjacent = F.lead("month", offset).over(month_window) == F.add_months(
            "month", offset
        )
        return F.when(is_adjacent, F.lead("regime", offset).over(month_window))

    return (
        decisions.withColumns(
            {
                "starts": ~F.col("regime").eqNullSafe(get_adjacent_regime(-1)),
                "following": get_adjacent_regime(1),
            }
        )
        .withColumn(
            "first_month",
            F.max(F.when(F.col("starts"), F.col("month"))).over(month_window),
        )
        .groupBy("watchlist_id", "first_month")
        .agg(
            F.max("month").alias("last_month"),
            F.max("regime").alias("regime"),
            F.count("*").cast("int").alias("month_count"),
            F.min("avg_risk_score").alias("low_score"),
            F.max("avg_risk_score").alias("high_score"),
            F.max_by("following", "month").alias("next_regime"),
        )
    )


def compute_hit_rates(
    scores: DataFrame,
    members: DataFrame,
    labels: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the precision and recall of each watchlist's risk-off decisions against downturn labels.

    Months in which every member's year-over-year change is null cannot be evaluated, and count
    only toward `unjudged_months`.
    """
    is_evaluable = F.col("judged")
    is_risk_off = is_evaluable & (F.col("regime") == "RISK_OFF")
    is_downturn = is_evaluable & (F.col("downturn") == 1)
    # Safe to broadcast: there is one label per month, regardless of input size.
    monthly_labels = F.broadcast(
        labels.groupBy(F.col("label_month").alias("month")).agg(
            F.max("downturn").alias("downturn")
        )
    )
    return materialize_if_large(
        join_watchlist_members(members, compute_series_points(scores))
        .groupBy(DECISION_KEY)
        .agg(
            *decision_aggregates(rules), (F.count("yoy_change_pct") > 0).alias("judged")
        )
        .join(monthly_labels, "month")
        .groupBy("watchlist_id")
        .agg(
            F.count_if(is_evaluable).alias("month_count"),
            F.count_if(~is_evaluable).alias("unjudged_months"),
            F.count_if(is_downturn).alias("downturn_months"),
            F.count_if(is_risk_off).alias("risk_off_months"),
            F.count_if(is_risk_off & is_downturn).alias("hits"),
        )
        .withColumn("precision", F.try_divide("hits", "risk_off_months"))
        .withColumn("recall", F.try_divide("hits", "downturn_months"))
    )


def pivotal_indicators(
    scores: DataFrame, members: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find members whose individual removal would change a watchlist's regime in a month.

    Leave-one-out scores subtract each member's contribution from the totals, so the cost is linear
    in the watchlist size.
    """
    contributions = join_watchlist_members(
        members, compute_series_points(scores).drop("yoy_change_pct")
    )
    totals = contributions.groupBy(DECISION_KEY).agg(
        F.sum("points").alias("total_points"), F.sum("weight").alias("total_weight")
    )
    score = round_ratio(F.col("total_points"), F.col("total_weight"))
    leave_one_out_score = round_ratio(
        F.expr("total_points - points"), F.expr("nullif(total_weight - weight, 0)")
    )
    return (
        salted_join(
            contributions, totals, DECISION_KEY, hot=hot_keys(members, ["watchlist_id"])
        )
        .select(
            *DECISION_KEY,
            "indicator_id",
            score.alias("avg_risk_score"),
            regime(score, rules).alias("regime"),
            leave_one_out_score.alias("score_without"),
            regime(leave_one_out_score, rules).alias("regime_without"),
        )
        .filter("regime != regime_without")
    )
