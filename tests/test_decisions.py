"""Tests for risk scores, the scorecard and decisions against hand-calculated results."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from riskvane.functions.scoring import (
    risk_direction,
    risk_score,
    round_score,
    round_ratio,
)
from riskvane.operators.decisions import get_latest_decisions, monthly_decisions
from riskvane.operators.scoring import monthly_scorecard, compute_weighted_scores
from riskvane.operators.signals import monthly_signals
from riskvane.rules import DEFAULT_RULES, HIGHER_IS_RISKIER, LOWER_IS_RISKIER, Rules
from tests.support import (
    MEANS_SCHEMA,
    config,
    make_df,
    listing,
    month,
    collect_rows,
    series,
    utc,
)

AS_OF = date(2024, 10, 15)
RUN_AT = utc(2024, 10, 15, 6)
BASE_YEAR = [100] * 12
PANEL = [
    *series("JOBLESS_RATE", BASE_YEAR + [120, 120, 110, 105, 100, 90, 90, 90, 105]),
    *series("PRICE_LEVEL", BASE_YEAR + [120, 120, 110, 105, 100, 95, 90, 90]),
    *series("RISK_SPREAD", BASE_YEAR + [120, 105, 110, 105, 100, 95, 95, 95, 105, 120]),
    *series("CURVE_SLOPE", BASE_YEAR + [80, 95, 90, 100, 100, 105, 105, 110, 100, 95]),
]
LISTINGS = [
    listing("JOBLESS_RATE", "GROWTH"),
    listing("PRICE_LEVEL", "INFLATION"),
    listing("RISK_SPREAD", "CREDIT"),
    listing("CURVE_SLOPE", "RATES", LOWER_IS_RISKIER),
]


def build_scorecard(spark, means, config_rows, rules=DEFAULT_RULES):
    signals_df = monthly_signals(make_df(spark, MEANS_SCHEMA, means), AS_OF, rules)
    return monthly_scorecard(
        compute_weighted_scores(signals_df, config(spark, *config_rows), rules),
        RUN_AT,
        rules,
    )


def get_decisions_by_month(spark, means, config_rows, rules=DEFAULT_RULES):
    decisions_df = monthly_decisions(
        build_scorecard(spark, means, config_rows, rules), AS_OF, RUN_AT, rules
    )
    return {row.month: row for row in decisions_df.collect()}


@pytest.fixture(scope="module")
def panel(spark):
    return get_decisions_by_month(spark, PANEL, LISTINGS)


def test_all_reachable_regime_and_confidence_pairs(panel):
    labels = [
        (row.avg_risk_score, row.regime, row.confidence)
        for _, row in sorted(panel.items())
    ]

    assert labels == [(1.0, "RISK_ON", "MEDIUM")] * 12 + [
        (-2.0, "RISK_OFF", "HIGH"),
        (-1.5, "RISK_OFF", "HIGH"),
        (-1.0, "RISK_OFF", "MEDIUM"),
        (-0.75, "NEUTRAL", "MEDIUM"),
        (0.0, "NEUTRAL", "LOW"),
        (0.25, "NEUTRAL", "LOW"),
        (0.5, "RISK_ON", "LOW"),
        (0.75, "RISK_ON", "MEDIUM"),
        (-0.67, "NEUTRAL", "LOW"),
        (-1.5, "RISK_OFF", "HIGH"),
    ]


def test_missing_category_defaults_to_zero_only_in_rationale(panel):
    september = panel[month(2024, 9)]

    assert september.inflation_score is None
    assert september.rationale == (
        "Regime: NEUTRAL | Avg Score: -0.67 | Growth: -1.00 | Inflation: 0.00 | Credit: -1.00"
        " | Unemployment: 105.00% | Credit Spread: 105.00bps"
    )


def test_rationale_is_null_when_headline_indicator_is_missing(panel):
    assert panel[month(2024, 10)].rationale is None


def test_scorecard_row(spark):
    august_df = build_scorecard(spark, PANEL, LISTINGS).filter(
        F.col("month") == month(2024, 8)
    )

    assert collect_rows(august_df) == [
        (month(2024, 8), 4, 0.75, 1, 1, 1, 0, 90, -10, 95, RUN_AT)
    ]


def test_latest_decisions_are_sorted_by_month_descending(spark):
    latest_df = get_latest_decisions(
        monthly_decisions(build_scorecard(spark, PANEL, LISTINGS), AS_OF)
    )

    assert [row.month for row in latest_df.collect()] == [
        month(2024, 10),
        month(2024, 9),
        month(2024, 8),
    ]


@pytest.mark.parametrize(
    ("interpretation", "expected"),
    [
        (HIGHER_IS_RISKIER, [1, 1, 1, 0, 0, -1, -1, -2]),
        (LOWER_IS_RISKIER, [1, -2, -1, -1, 0, 0, 1, 1]),
        ("higher_is_riskier", [0] * 8),
        (None, [0] * 8),
    ],
)
def test_risk_scores_at_band_boundaries(spark, interpretation, expected):
    changes = [
        (change, interpretation) for change in (None, -11, -10, -5, 0, 5, 10, 11)
    ]
    df = make_df(spark, "change double, interpretation string", changes)
    score_col = risk_score(
        F.col("change"), risk_direction(F.col("interpretation")), band=10
    )

    assert [score for _, score in collect_rows(df, "change", score_col)] == expected


def test_band_comparison_uses_unrounded_changes(spark):
    means = series("A", [4.0] * 12 + [4.4]) + series("B", BASE_YEAR + [110])
    row = get_decisions_by_month(
        spark, means, [listing("A", "GROWTH"), listing("B", "CREDIT")]
    )[month(2024, 1)]

    assert (row.growth_score, row.credit_score) == (-2, -1)


def test_labels_use_rounded_score(spark):
    config_rows = [listing("A")] * 99 + [listing("A", interpretation=None)] * 101
    (row,) = get_decisions_by_month(spark, series("A", [1]), config_rows).values()

    assert (row.avg_risk_score, row.regime) == (0.5, "RISK_ON")


def test_duplicate_config_row_doubles_weight_and_unmatched_series_are_excluded(spark):
    means = series("CALM", BASE_YEAR + [50])
    for name in ["TWICE", "INACTIVE", "UNDECIDED", "LOWER_CASE", "UNLISTED", None]:
        means += series(name, BASE_YEAR + [200])
    config_rows = [
        listing(name) for name in ["CALM", "TWICE", "TWICE", "lower_case", None]
    ]
    config_rows += [
        listing("INACTIVE", active=False),
        listing("UNDECIDED", active=None),
    ]
    scorecard_df = build_scorecard(spark, means, config_rows)

    assert collect_rows(scorecard_df, "month", "indicator_count", "avg_risk_score")[
        -1
    ] == (month(2024, 1), 2, -1)


def test_decisions_use_five_year_lookback(spark):
    means = series("A", [1] * 72, date(2018, 1, 1))

    assert min(
        get_decisions_by_month(spark, means, [listing("A")], Rules(signal_months=None))
    ) == month(2019, 11)


def test_custom_rules_override_band_thresholds_and_headline_indicators(spark):
    rules = Rules(
        band=25,
        risk_off_up_to=-1.2,
        high_confidence_from=1,
        unemployment_id="CURVE_SLOPE",
    )
    row = get_decisions_by_month(spark, PANEL, LISTINGS, rules)[month(2024, 1)]

    assert (row.avg_risk_score, row.regime, row.confidence, row.unemployment_rate) == (
        -1,
        "NEUTRAL",
        "HIGH",
        80,
    )


def test_rationale_avoids_scientific_notation_and_negative_zero(spark):
    means = series("JOBLESS_RATE", [12345678.9]) + series("RISK_SPREAD", [-0.001])
    (row,) = get_decisions_by_month(spark, means, LISTINGS).values()

    assert row.rationale.endswith("Unemployment: 12345678.90% | Credit Spread: 0.00bps")


def test_round_score_rounds_half_away_from_zero(spark):
    cases = {1.005: 1.01, -1.005: -1.01, 0.49499999999999994: 0.5, 0.4949: 0.49}
    df = make_df(spark, "x double", [(x,) for x in cases])

    assert dict(collect_rows(df, "x", round_score(F.col("x")))) == cases


def test_integer_ratios_round_exactly(spark):
    ratios = [
        (points, weight)
        for weight in (1, 3, 8, 40, 200)
        for points in range(-2 * weight, weight + 1)
    ]
    df = make_df(spark, "points bigint, weight bigint", ratios)

    for points, weight, result in collect_rows(
        df, "*", round_ratio(F.col("points"), F.col("weight"))
    ):
        assert result == float(
            (Decimal(points) / weight).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
