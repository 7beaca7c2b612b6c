"""Tests for decision comparisons where a month exists on only one side."""

from datetime import date

from riskvane.operators.explain import config_change_impact
from riskvane.operators.signals import compute_signal_history
from riskvane.operators.vintages import point_in_time_decisions
from tests.support import (
    MEANS_SCHEMA,
    config,
    make_df,
    listing,
    month,
    observations,
    collect_rows,
    series,
    utc,
)


def test_count_is_null_when_config_version_has_no_scores_for_month(spark):
    signals_df = compute_signal_history(
        make_df(spark, MEANS_SCHEMA, series("OLD", [1]) + series("NEW", [None, 1]))
    )
    impact_df = config_change_impact(
        signals_df, config(spark, listing("OLD")), config(spark, listing("NEW"))
    )

    assert collect_rows(impact_df) == [
        (month(2023, 1), 1, None, 1.0, None, "RISK_ON", None, 0, 1, 0),
        (month(2023, 2), None, 1, None, 1.0, None, "RISK_ON", 1, 0, 0),
    ]


def test_point_in_time_decisions_exclude_rows_loaded_at_or_after_cutoff(spark):
    load_times = {month(2024, 1): utc(2024, 1, 15), month(2023, 6): utc(2024, 3, 1)}
    rows = [
        (name, day, value, load_times.get(day, utc(2024, 1, 1)))
        for name, day, value in series("A", [100] * 12 + [150])
    ]
    decisions_df = point_in_time_decisions(
        observations(spark, rows), config(spark, listing("A")), date(2024, 6, 15)
    )

    assert collect_rows(
        decisions_df, "month", "age_months", "known_count", "known_regime", "overturned"
    )[-3:] == [
        (month(2024, 1), 0, 0, None, False),
        (month(2024, 1), 1, 1, "RISK_ON", True),
        (month(2024, 1), 2, 1, "RISK_OFF", False),
    ]
