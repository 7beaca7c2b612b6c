"""Tests for monthly means and their period-over-period changes."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest

from riskvane.operators.signals import (
    compute_monthly_means,
    compute_monthly_means_from_totals,
    monthly_signals,
    compute_partial_totals,
    compute_signal_history,
)
from riskvane.queries import layers
from riskvane.queries.dataset import AS_OF, Dataset
from riskvane.rules import Rules
from tests.support import (
    INF,
    MEANS_SCHEMA,
    NAN,
    make_df,
    observations,
    collect_rows,
    series,
)


def test_mean_includes_duplicates_and_excludes_non_finite_values(spark):
    rows = [
        ("A", date(2024, 1, day), value)
        for day, value in [(1, 1.0), (1, 1.0), (31, 7.0), (2, NAN), (3, -INF)]
    ]

    assert collect_rows(compute_monthly_means(observations(spark, rows))) == [
        ("A", date(2024, 1, 1), 3, 3.0, None)
    ]


def test_means_are_exact_at_every_magnitude_and_in_any_order(spark):
    rng = random.Random(2)
    groups = {
        f"1e{power}/{run}": [
            round(rng.uniform(-0.5, 1) * 10**power, 3 if power < 9 else 0)
            for _ in range(60)
        ]
        for power in range(0, 21)
        for run in range(3)
    }
    groups |= {
        "halves": [0.0000005, 1.0000015, -2.0000025],
        "cancels": [1e18, 0.1, -1e18],
        "flat": [0.1] * 10,
    }
    rows = [
        (name, date(2024, 1, rng.randint(1, 31)), value)
        for name in groups
        for value in groups[name]
    ]
    rng.shuffle(rows)
    shuffled_df = observations(spark, rows).repartition(7)

    def compute_exact_mean(values):
        scaled_values = [
            (Decimal(repr(v)) if abs(v) < 1e9 else Decimal(v)).scaleb(6) for v in values
        ]
        return (
            sum(int(v.to_integral_value(ROUND_HALF_UP)) for v in scaled_values)
            / 10**6
            / len(values)
        )

    expected = sorted(
        (name, compute_exact_mean(values)) for name, values in groups.items()
    )
    daily_totals_df = compute_partial_totals(
        shuffled_df, "indicator_id", "observation_date"
    )
    assert (
        collect_rows(
            compute_monthly_means(shuffled_df), "indicator_id", "current_value"
        )
        == expected
    )
    assert (
        collect_rows(
            compute_monthly_means_from_totals(daily_totals_df),
            "indicator_id",
            "current_value",
        )
        == expected
    )


def test_ties_round_away_from_zero_at_every_magnitude(spark):
    means_df = compute_monthly_means(
        observations(
            spark, series("A", [0.0078125, 10000000.0078125, -30000000.0078125])
        )
    )

    assert [row[1] for row in collect_rows(means_df, "month", "current_value")] == [
        0.007813,
        10000000.007813,
        -30000000.007813,
    ]


def test_large_values_cancel_in_any_order(spark):
    orderings = enumerate(permutations([1e30, 1e8, -1e30]))
    rows = [
        (str(i), date(2024, 1, 1), value) for i, values in orderings for value in values
    ]

    assert (
        collect_rows(
            compute_monthly_means(observations(spark, rows).coalesce(1)),
            "current_value",
        )
        == [(1e8 / 3,)] * 6
    )


def test_extreme_doubles_do_not_overflow(spark):
    means_df = compute_monthly_means(
        observations(spark, series("A", [1.7e308, -1e300]))
    )

    assert collect_rows(means_df, "current_value") == [(-1e300,), (1.7e308,)]


def test_computes_percent_changes_and_rolling_mean(spark):
    signals_df = compute_signal_history(
        make_df(spark, MEANS_SCHEMA, series("A", [100] * 12 + [120, 120, 110, 105]))
    )
    first, *_, last = collect_rows(signals_df)

    assert first[2:] == (100, None, None, None, 100)
    assert last[2:] == pytest.approx((105, -500 / 110, -12.5, 5, 335 / 3))


def test_lags_count_rows_and_not_calendar_months(spark):
    values = [50, 100, 100, 100, 100, None, 100, 100, 100, 100, 100, 100, 100, 100]
    yoy_by_month = dict(
        collect_rows(
            compute_signal_history(make_df(spark, MEANS_SCHEMA, series("A", values))),
            "month",
            "yoy_change_pct",
        )
    )

    assert (yoy_by_month[date(2024, 1, 1)], yoy_by_month[date(2024, 2, 1)]) == (
        None,
        100,
    )


def test_percent_change_uses_signed_denominator(spark):
    signals_df = compute_signal_history(
        make_df(spark, MEANS_SCHEMA, series("A", [-0.5, -0.25]))
    )

    assert collect_rows(signals_df, "mom_change_pct") == [(None,), (-50,)]


def test_zero_base_returns_null_or_raises_when_configured(spark):
    means_df = make_df(spark, MEANS_SCHEMA, series("A", [0, 1]))

    assert collect_rows(compute_signal_history(means_df), "mom_change_pct") == [
        (None,),
        (None,),
    ]
    with pytest.raises(Exception, match="base of zero"):
        compute_signal_history(means_df, Rules(fail_on_zero_base=True)).collect()


@pytest.mark.parametrize(
    ("as_of", "first_month"),
    [(date(2025, 1, 15), date(2022, 2, 1)), (date(2025, 1, 1), date(2022, 1, 1))],
)
def test_three_year_cutoff_applies_after_lags_and_keeps_future_months(
    spark, as_of, first_month
):
    means_df = make_df(spark, MEANS_SCHEMA, series("A", [100] * 72, date(2020, 1, 1)))
    first, *_, last = collect_rows(
        monthly_signals(means_df, as_of), "month", "yoy_change_pct"
    )

    assert (first, last) == ((first_month, 0), (date(2025, 12, 1), 0))


def test_published_view_matches_operator_output(spark, odd_dir):
    computed_df = monthly_signals(
        compute_monthly_means(Dataset(spark, odd_dir).cleaned()), AS_OF
    )
    published_df = layers.monthly_signals(spark, odd_dir)

    assert [tuple(row) for row in published_df.collect()] == collect_rows(computed_df)
