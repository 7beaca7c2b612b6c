"""Reconstruct point-in-time monthly means and decisions from the data available to earlier runs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskvane.functions.dates import (
    month_number,
    month_number_of,
    month_start,
    utc_date,
)
from riskvane.functions.expressions import SUM_PARTS, exact_total, pct_change
from riskvane.functions.scoring import confidence, regime
from riskvane.operators.decisions import monthly_decisions
from riskvane.operators.scoring import monthly_scorecard, compute_weighted_scores
from riskvane.operators.signals import (
    CHANGE_LAGS,
    compute_monthly_means_from_totals,
    monthly_signals,
    compute_partial_totals,
)
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage.scratch import materialize_if_large
from riskvane.storage.sizing import repartition_if_large

# Sentinel later than any real run, used for rows without a load time and for open-ended vintages.
OPEN_ENDED_RUN = 2**30


def first_run_after(loaded_at: Column | str, run_day: int) -> Column:
    """Return the month number of the first monthly run (00:00 UTC on `run_day`) after `loaded_at`."""
    return F.coalesce(
        month_number(F.date_sub(utc_date(loaded_at), run_day - 1)) + 1,
        F.lit(OPEN_ENDED_RUN),
    )


def compute_arrival_totals(measurements: DataFrame, known_from: Column) -> DataFrame:
    """Compute partial totals per series, month and `known_from`, partitioned by series.

    `known_from` is the first run in which a row is available.
    """
    arrivals = measurements.withColumns(
        {"observation_date": month_start("observation_date"), "known_from": known_from}
    )
    totals = compute_partial_totals(
        arrivals, "indicator_id", "observation_date", "known_from"
    )
    return repartition_if_large(totals.repartition("indicator_id"), "indicator_id")


def build_monthly_vintages(totals: DataFrame) -> DataFrame:
    """Build every version of a month's `current_value`, valid from run `known_from` through `known_until`."""
    cumulative_window = (
        "OVER (PARTITION BY indicator_id, observation_date ORDER BY known_from)"
    )
    running_total = exact_total(
        *(f"sum({part}) {cumulative_window}" for part in SUM_PARTS)
    )
    return totals.selectExpr(
        "indicator_id",
        "observation_date AS month",
        f"{running_total} / sum(observation_count) {cumulative_window} AS current_value",
        "known_from",
        f"coalesce(lead(known_from) {cumulative_window} - 1, {OPEN_ENDED_RUN}) AS known_until",
    )


def _compute_point_in_time_signals(
    vintages: DataFrame, first_run: int, max_age: int
) -> DataFrame:
    """Compute each month's year-over-year change as of its own run and the next `max_age` runs.

    Each series' vintages are collected into one array, whose size is bounded by the date range. Each run
    selects only the latest few months available to it, which avoids duplicating the full history per run.
    """
    history = F.col("history")
    yoy_lag = CHANGE_LAGS["yoy_change_pct"]

    def get_evaluation_runs(vintage: Column) -> Column:
        return F.sequence(vintage["number"], vintage["number"] + max_age)

    def build_run_snapshot(run: Column) -> Column:
        valid_vintages = F.filter(
            history,
            lambda vintage: run.between(vintage["known_from"], vintage["known_until"]),
        )
        return F.struct(
            run.alias("run"),
            F.slice(valid_vintages, 1, max_age + 1 + yoy_lag).alias("newest"),
        )

    vintage = F.struct(
        month_number("month").alias("number"),
        "month",
        "current_value",
        "known_from",
        "known_until",
    )
    runs = F.filter(
        F.array_distinct(F.flatten(F.transform(history, get_evaluation_runs))),
        lambda run: run >= first_run,
    )
    return (
        vintages.groupBy("indicator_id")
        .agg(F.sort_array(F.collect_list(vintage), asc=False).alias("history"))
        .select("indicator_id", F.inline(F.transform(runs, build_run_snapshot)))
        .select(
            "*",
            F.posexplode(F.slice("newest", 1, max_age + 1)).alias("position", "own"),
        )
        .selectExpr(
            "indicator_id",
            "own.month",
            "run - own.number AS age_months",
            "own.current_value",
            f"{pct_change('own.current_value', f'get(newest, position + {yoy_lag}).current_value')} AS yoy_change_pct",
        )
        .filter(F.col("age_months") <= max_age)
    )


def signals_known_later(
    measurements: DataFrame, first_month: date, age: int
) -> DataFrame:
    """Compute each month's year-over-year change as of `age` months after its start, for runs from `first_month` on."""
    first_run = month_number_of(first_month)
    known_from = F.greatest(
        first_run_after("loaded_at", 1),
        month_number("observation_date") + age,
        F.lit(first_run),
    )
    return _compute_point_in_time_signals(
        build_monthly_vintages(compute_arrival_totals(measurements, known_from)),
        first_run,
        age,
    )


def point_in_time_decisions(
    measurements: DataFrame,
    config: DataFrame,
    as_of: date,
    *,
    max_age: int = 2,
    run_day: int = 15,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each month's final decision with its point-in-time decisions 0 to `max_age` months later.

    Each run uses only rows loaded before it, for both the means and the row-based lags.
    """
    first_run = month_number_of(as_of) - min(
        rules.signal_months or rules.decision_months, rules.decision_months
    )
    # Clamp `known_from`: a row is irrelevant before its own month's run or the first reported run.
    known_from = F.greatest(
        first_run_after("loaded_at", run_day),
        month_number("observation_date"),
        F.lit(first_run),
    )
    totals = compute_arrival_totals(measurements, known_from)

    point_in_time_scores = compute_weighted_scores(
        _compute_point_in_time_signals(
            build_monthly_vintages(totals), first_run, max_age
        ),
        config,
        rules,
    )
    point_in_time_scorecard = monthly_scorecard(
        point_in_time_scores, rules=rules, per=["age_months"]
    ).selectExpr(
        "month",
        "age_months",
        "indicator_count AS known_count",
        "avg_risk_score AS known_score",
    )
    final_signals = monthly_signals(
        compute_monthly_means_from_totals(totals), as_of, rules
    )
    final_scorecard = monthly_scorecard(
        compute_weighted_scores(final_signals, config, rules), rules=rules
    )
    final_decisions = monthly_decisions(final_scorecard, as_of, rules=rules).withColumn(
        "age_months", F.explode(F.sequence(F.lit(0), F.lit(max_age)))
    )

    known_regime = regime(F.col("known_score"), rules)
    decisions = final_decisions.join(
        point_in_time_scorecard, ["month", "age_months"], "left"
    ).select(
        "month",
        "age_months",
        F.coalesce("known_count", F.lit(0)).alias("known_count"),
        "known_score",
        known_regime.alias("known_regime"),
        confidence(F.col("known_score"), rules).alias("known_confidence"),
        F.col("avg_risk_score").alias("final_score"),
        F.col("regime").alias("final_regime"),
        F.coalesce(known_regime != F.col("regime"), F.lit(False)).alias("overturned"),
    )
    return materialize_if_large(decisions)
