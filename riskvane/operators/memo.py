"""Generate a short, templated memo from each watchlist's monthly metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskvane.operators.watchlists import (
    DECISION_KEY,
    decision_aggregates,
    join_watchlist_members,
    compute_series_points,
    watchlist_window,
)
from riskvane.rules import DEFAULT_RULES, Rules


def _format_label(label: Column | str) -> Column:
    return F.translate(F.lower(label), "_", "-")


def _format_month(month: Column | str) -> Column:
    return F.date_format(month, "MMMM yyyy")


def _summary_sentence() -> Column:
    return F.format_string(
        "In %s, watchlist %d is %s with %s confidence, at a mean score of %.2f."
        " Scored indicators: %d, of which %d adverse and %d favourable.",
        _format_month("month"),
        "watchlist_id",
        _format_label("regime"),
        _format_label("confidence"),
        "avg_risk_score",
        "indicator_count",
        "adverse_count",
        "favourable_count",
    )


def _driver_sentence(label: str, driver: Column) -> Column:
    template = f"The {label} is %s, at %+.1f%% on the year."
    return F.when(
        driver.isNotNull(),
        F.format_string(template, driver["indicator_id"], driver["change"]),
    )


def _caveat_sentence() -> Column:
    sentence = F.format_string(
        "Scored without a yearly change to go by: %d.", "unmeasured_count"
    )
    return F.when(F.col("unmeasured_count") > 0, sentence)


def _format_change(column: str, previous: Column, number_format: str) -> Column:
    value = F.col(column)
    prev_value = previous[column]
    text = F.format_string(
        f"%s from {number_format}",
        F.when(value > prev_value, "up").otherwise("down"),
        prev_value,
    )
    return F.when(value == prev_value, "unchanged").otherwise(text)


def _change_sentence(previous: Column) -> Column:
    regime_change_text = F.concat(
        F.lit("turned from "), _format_label(previous["regime"])
    )
    sentence = F.format_string(
        "Since %s the regime has %s; the score is %s and the number of adverse indicators is %s.",
        _format_month(previous["month"]),
        F.when(previous["regime"] == F.col("regime"), "held").otherwise(
            regime_change_text
        ),
        _format_change("avg_risk_score", previous, "%.2f"),
        _format_change("adverse_count", previous, "%d"),
    )
    return F.when(previous.isNull(), "This is the list's first decision.").otherwise(
        sentence
    )


def build_monthly_memos(
    scores: DataFrame, members: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each watchlist decision with a `memo` on its regime, top drivers and changes since the previous one."""
    points = F.col("points")
    yoy_change = F.col("yoy_change_pct")

    def get_top_driver(condition: Column) -> Column:
        candidate = F.struct(
            -F.abs(yoy_change), "indicator_id", yoy_change.alias("change")
        )
        return F.min(F.when(condition & yoy_change.isNotNull(), candidate))

    metrics = (
        join_watchlist_members(members, compute_series_points(scores))
        .groupBy(DECISION_KEY)
        .agg(
            *decision_aggregates(rules),
            F.count_if(points < 0).alias("adverse_count"),
            F.count_if(points > 0).alias("favourable_count"),
            F.count_if(yoy_change.isNull()).alias("unmeasured_count"),
            get_top_driver(points < 0).alias("drag"),
            get_top_driver(points > 0).alias("support"),
        )
    )
    previous = F.lag(
        F.struct("month", "regime", "avg_risk_score", "adverse_count")
    ).over(watchlist_window())
    memo = F.concat_ws(
        " ",
        _summary_sentence(),
        _caveat_sentence(),
        _driver_sentence("heaviest drag", F.col("drag")),
        _driver_sentence("strongest support", F.col("support")),
        _change_sentence(F.col("previous")),
    )
    return metrics.withColumn("previous", previous).select(
        *DECISION_KEY, "avg_risk_score", "regime", "confidence", memo.alias("memo")
    )
