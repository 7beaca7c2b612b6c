"""Expressions that score percent changes and map mean scores to regime and confidence labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskvane.rules import DEFAULT_RULES, HIGHER_IS_RISKIER, LOWER_IS_RISKIER, Rules


def risk_direction(interpretation: Column) -> Column:
    """Return 1 if higher values are riskier, -1 if lower values are, and null otherwise."""
    return F.when(interpretation == HIGHER_IS_RISKIER, 1).when(
        interpretation == LOWER_IS_RISKIER, -1
    )


def risk_score(change: Column, direction: Column, band: float) -> Column:
    """Score a percent change from -2 (strongly adverse) to +1 (favourable).

    A series without a known `risk_direction` scores 0. A null change scores +1, so the
    first year of a series looks favourable.
    """
    adverse_change = change * direction
    return (
        F.when(direction.isNull(), 0)
        .when(adverse_change > band, -2)
        .when(adverse_change > 0, -1)
        .when(adverse_change > -band, 0)
        .otherwise(1)
    )


def round_score(score: Column) -> Column:
    """Round half away from zero to two decimals, first rounding to eight to remove floating-point noise."""
    return F.round(F.round(score, 8), 2)


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers to two decimals, rounding exact halves away from zero."""
    hundredths = F.call_function(
        "div",
        200 * numerator + F.signum(numerator).cast("long") * denominator,
        2 * denominator,
    )
    return hundredths / 100


def regime(score: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a rounded mean score to its risk regime, or null if the score is null."""
    return (
        F.when(score >= rules.risk_on_from, "RISK_ON")
        .when(score <= rules.risk_off_up_to, "RISK_OFF")
        .when(score.isNotNull(), "NEUTRAL")
    )


def confidence(score: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a rounded mean score to its confidence level, or null if the score is null."""
    abs_score = F.abs(score)
    return (
        F.when(abs_score >= rules.high_confidence_from, "HIGH")
        .when(abs_score >= rules.medium_confidence_from, "MEDIUM")
        .when(score.isNotNull(), "LOW")
    )
