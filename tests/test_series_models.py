"""Tests comparing per-series and per-ticker models with naive reference implementations."""

import math
from functools import cache

import numpy as np
import pytest

from riskvane.models.arrays import standardize_paths
from riskvane.models.regression import series_forecasts, ticker_indicator_betas
from riskvane.models.segmentation import detect_level_shifts
from riskvane.models.smoothing import smooth_levels, decompose_trend_cycle
from riskvane.operators.series_statistics import standardize_signals
from riskvane.queries import markets
from riskvane.queries import series as queries
from tests.odd_tables import HEADLINE_SERIES
from tests.support import (
    MEANS_SCHEMA,
    run_sql_definition,
    make_df,
    month,
    collect_rows,
    series,
    to_pandas,
)


def group_by_series(pdf):
    return dict(list(pdf.sort_values("month").groupby("indicator_id")))


def test_trend_matches_penalized_least_squares_solution(spark, data_dir):
    history = group_by_series(run_sql_definition(data_dir, "monthly_history"))
    result = group_by_series(to_pandas(queries.trend_cycle_split(spark, data_dir)))

    assert result.keys() == {
        name for name, group in history.items() if len(group) >= 24
    }
    for name, group in result.items():
        values = history[name].current_value.to_numpy()
        second_difference = np.diff(np.eye(len(values)), 2, axis=0)
        trend = np.linalg.solve(
            np.eye(len(values)) + 129_600 * second_difference.T @ second_difference,
            values,
        )
        tolerance = 1e-8 * np.abs(values).max()
        assert group.month.tolist() == history[name].month.tolist()
        np.testing.assert_allclose(group.trend, trend, rtol=0, atol=tolerance)
        np.testing.assert_allclose(group.cycle, values - trend, rtol=0, atol=tolerance)


def test_linear_series_has_zero_cycle_regardless_of_length(spark):
    rows = (
        series("SHORT", range(24))
        + series("LONG", range(0, 9000, 3))
        + series("TOO_SHORT", range(23))
    )
    result = to_pandas(decompose_trend_cycle(make_df(spark, MEANS_SCHEMA, rows)))

    assert set(result.indicator_id) == {"SHORT", "LONG"}
    assert (result.cycle == 0).all()


def test_smoothing_counts_a_gap_as_one_step(spark):
    result = smooth_levels(
        make_df(
            spark, MEANS_SCHEMA, series("A", [10, None, None, 20]) + series("B", [4])
        )
    )

    assert collect_rows(result, "level", "slope") == [
        (4, 0),
        (10, 0),
        pytest.approx((13, 0.3)),
    ]


def test_smoothing_keeps_series_independent_at_scale(spark):
    rows = [row for i in range(4500) for row in series(f"S{i}", [i] * (1 + i % 5))]
    result = to_pandas(smooth_levels(make_df(spark, MEANS_SCHEMA, rows)))

    assert len(result) == len(rows)
    np.testing.assert_allclose(result.level, result.current_value)


def compute_min_segmentation_cost(values, penalty):
    @cache
    def compute_suffix_cost(start):
        ends = range(start + 12, len(values) + 1)
        costs = [
            np.var(values[start:end]) * (end - start)
            + penalty
            + compute_suffix_cost(end)
            for end in ends
        ]
        return 0 if start == len(values) else min(costs, default=math.inf)

    return compute_suffix_cost(0)


def test_level_shifts_minimize_segmentation_cost(spark, odd_dir):
    history = group_by_series(run_sql_definition(odd_dir, "monthly_history"))
    result = group_by_series(to_pandas(queries.level_shifts(spark, odd_dir)))

    assert result.keys() == {
        name
        for name, group in history.items()
        if len(group) >= 24 and np.ptp(group.current_value)
    }
    for name, group in result.items():
        values = history[name].current_value.to_numpy()
        penalty = 4 * math.log(len(values)) * values.var()
        segments = group.groupby("segment").current_value
        cost = ((values - group.segment_mean) ** 2).sum() + penalty * segments.ngroups
        assert cost == pytest.approx(compute_min_segmentation_cost(values, penalty))
        assert group.segment.is_monotonic_increasing and set(group.segment) == set(
            range(1, segments.ngroups + 1)
        )
        assert segments.size().min() >= 12
        np.testing.assert_allclose(group.segment_mean, segments.transform("mean"))


def test_level_shifts_start_new_segment_at_each_rebasing(spark):
    rows = series("A", [100] * 40 + [0] * 50 + [200] * 30) + series("B", [1, 2] * 12)
    counts_df = (
        detect_level_shifts(make_df(spark, MEANS_SCHEMA, rows))
        .groupBy("indicator_id", "segment", "segment_mean")
        .count()
    )

    assert collect_rows(counts_df) == [
        ("A", 1, 100, 40),
        ("A", 2, 0, 50),
        ("A", 3, 200, 30),
        ("B", 1, 1.5, 24),
    ]


def test_betas_match_direct_least_squares_fit(spark, data_dir):
    changes = run_sql_definition(data_dir, "monthly_history").pivot(
        index="month", columns="indicator_id", values="mom_change_pct"
    )
    returns = (
        run_sql_definition(data_dir, "monthly_returns")
        .join(changes[HEADLINE_SERIES], on="month")
        .dropna()
    )
    expected = {
        ticker: group for ticker, group in returns.groupby("ticker") if len(group) >= 24
    }
    result = to_pandas(markets.ticker_indicator_betas(spark, data_dir)).set_index(
        "ticker"
    )

    assert expected and sorted(result.index) == sorted(expected)
    for ticker, group in expected.items():
        design_matrix = np.column_stack([np.ones(len(group)), group[HEADLINE_SERIES]])
        coefficients, (ss_residual,), *_ = np.linalg.lstsq(
            design_matrix, group.return_pct
        )
        ss_total = len(group) * group.return_pct.var(ddof=0)
        r_squared = 1 - ss_residual / ss_total if ss_total else np.nan
        np.testing.assert_allclose(
            result.loc[ticker], [len(group), *coefficients, r_squared], atol=1e-9
        )


@pytest.mark.parametrize(
    "third",
    [lambda a, b: 0.1, lambda a, b: 0.3 * a - 2 * b + 1],
    ids=["constant", "dependent"],
)
def test_betas_are_null_for_rank_deficient_design(spark, third):
    samples = [(month(2020, n), math.sin(n), math.cos(2 * n)) for n in range(1, 31)]
    changes = [
        (name, m, x)
        for m, a, b in samples
        for name, x in zip(HEADLINE_SERIES, (a, b, third(a, b)))
    ]
    history_df = make_df(
        spark, "indicator_id string, month date, mom_change_pct double", changes
    )
    returns_df = make_df(
        spark,
        "ticker string, month date, return_pct double",
        [("T", m, a * b) for m, a, b in samples],
    )

    assert collect_rows(ticker_indicator_betas(returns_df, history_df)) == [
        ("T", 30, None, None, None, None, None)
    ]


def test_models_are_numerically_stable_for_near_constant_series(spark):
    ulp_offsets = [int(n % 5 == 0) for n in range(30)] + [2] * 13
    near_constant = [0.1 + offset * math.ulp(0.1) for offset in ulp_offsets]
    means_df = make_df(
        spark,
        MEANS_SCHEMA,
        series("PLAIN", ulp_offsets) + series("TINY", near_constant),
    )

    for result, column in [
        (standardize_signals(means_df), "z_score"),
        (series_forecasts(means_df), "slope"),
        (detect_level_shifts(means_df), "segment"),
    ]:
        actual = group_by_series(to_pandas(result))
        np.testing.assert_allclose(actual["TINY"][column], actual["PLAIN"][column])

    paths_df = spark.createDataFrame(
        [("TINY", near_constant)], "indicator_id string, path array<double>"
    )
    np.testing.assert_allclose(
        standardize_paths(paths_df).first().path,
        (ulp_offsets - np.mean(ulp_offsets)) / np.std(ulp_offsets),
    )
