"""Tests that data quality checks count injected violations and pass on valid data."""

from datetime import date

import pytest

from riskvane.operators.checks import Check, build_check_report
from riskvane.plans.layers import publish_layers
from riskvane.plans.quality import check_layers
from riskvane.rules import REGIMES
from riskvane.storage.relations import (
    CONFIG_INDICATORS,
    MONTHLY_DECISIONS,
    OBSERVATIONS,
)
from tests.support import config, make_df, listing, observations, collect_rows, series


@pytest.mark.parametrize(
    ("check", "values", "failures"),
    [
        (Check("label", "not_null"), ["A", "", None, None], 2),
        (Check("label", "unique"), ["A", "A", "A", "B", None, None], 1),
        (
            Check("label", "accepted_values", REGIMES),
            ["RISK_ON", "risk_on", "PANIC", "PANIC", None],
            3,
        ),
        (Check("label", "unique"), [], 0),
    ],
)
def test_check_report_counts_failures(spark, check, values, failures):
    df = make_df(spark, "label string", [(value,) for value in values])

    assert collect_rows(build_check_report({"t": (df, [check])})) == [
        ("t", "label", check.name, failures, failures == 0)
    ]


def test_unknown_check_raises_value_error(spark):
    with pytest.raises(ValueError, match="positive"):
        build_check_report({"t": (spark.range(1), [Check("id", "positive")])})


def test_check_layers_validates_published_data(spark, store):
    store.replace(OBSERVATIONS, observations(spark, series("A", [1, 2])))
    store.replace(CONFIG_INDICATORS, config(spark, listing("A")))
    decisions_df = publish_layers(store, date(2024, 1, 15))

    report_df, passed = check_layers(store)
    assert passed and report_df.count() == 12

    store.replace(
        MONTHLY_DECISIONS,
        decisions_df.union(decisions_df.limit(1).replace("RISK_ON", "PANIC")),
    )
    report_df, passed = check_layers(store)
    assert not passed
    assert collect_rows(
        report_df.filter("NOT passed"), "column_name", "check_name", "failures"
    ) == [
        ("month", "unique", 1),
        ("regime", "accepted_values", 1),
    ]
