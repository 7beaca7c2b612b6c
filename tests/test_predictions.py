"""Tests for trained models: accuracy on held-out months and absence of look-ahead bias."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskvane.models import logistic
from riskvane.models.early_warning import downturn_probability, score_risk_model
from riskvane.models.hidden_regimes import infer_latent_regimes
from riskvane.models.logistic import fit_logistic_regression
from riskvane.models.nowcast import nowcast_missing_series
from riskvane.queries import panel, watchlists
from riskvane.queries.dataset import Dataset
from riskvane.queries.definitions import load_query_sql
from riskvane.rules import LOWER_IS_RISKIER, REGIMES
from riskvane.schemas import DOWNTURN_LABELS
from tests.support import (
    MEANS_SCHEMA,
    assert_same_rows,
    config,
    make_df,
    listing,
    month,
    collect_rows,
    run_sql,
    series,
    to_pandas,
    utc,
)

START = date(2015, 1, 1)

WARNING_EXAMPLES_SQL = f"""
    WITH scored AS (
        SELECT indicator_id, month, min(risk_score) AS score
        FROM ({load_query_sql("score_history")}) WHERE yoy_change_pct IS NOT NULL GROUP BY ALL
    )
    SELECT indicator_id, own.month, (later.score < 0)::INT AS outcome
    FROM scored AS own JOIN scored AS later USING (indicator_id)
    WHERE later.month = own.month + INTERVAL 3 MONTH
"""

UNPUBLISHED_FIGURES_SQL = f"""
    WITH known AS (
        SELECT target::DATE AS target, indicator_id, month, avg(value) AS mean
        FROM ({load_query_sql("measurements")})
        JOIN generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS targets(target)
            ON month IN (target, target - INTERVAL 1 MONTH)
            AND epoch_us(loaded_at) < epoch_us(target + INTERVAL 1 MONTH)
        GROUP BY ALL
    ), missing AS (
        SELECT indicator_id, target AS month, any_value(mean) AS carried_value
        FROM known GROUP BY indicator_id, target HAVING max(known.month) < target
    )
    SELECT missing.*, current_value AS actual_value
    FROM missing LEFT JOIN ({load_query_sql("monthly_history")}) USING (indicator_id, month)
"""


def test_logistic_regression_recovers_observed_positive_rates(spark):
    training_df = make_df(
        spark,
        "x int, y int",
        [(0, 0)] * 900 + [(0, 1)] * 100 + [(1, 0)] * 300 + [(1, 1)] * 700,
    )
    probability = fit_logistic_regression(training_df, ["x"], "y", ridge=1e-9)

    assert dict(
        collect_rows(training_df.select("x", probability).distinct())
    ) == pytest.approx({0: 0.1, 1: 0.7})


def test_logistic_regression_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_PASSES", 2)

    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_logistic_regression(
            make_df(spark, "x int, y int", [(0, 0), (1, 1)] * 50), ["x"], "y"
        )


def test_early_warning_outperforms_base_rate_on_holdout_months(spark, data_dir):
    result = panel.score_risk_model(spark, data_dir).toArrow()
    holdout = run_sql(
        data_dir, f"{WARNING_EXAMPLES_SQL} AND own.month >= DATE '2023-01-01'"
    )
    base_rate = np.mean(
        run_sql(data_dir, f"{WARNING_EXAMPLES_SQL} AND own.month < DATE '2022-10-01'")[
            "outcome"
        ]
    )

    assert_same_rows(result.drop_columns("probability"), holdout)
    pdf = result.to_pandas()
    assert pdf.probability.between(0, 1).all()
    assert ((pdf.probability - pdf.outcome) ** 2).mean() <= 0.7 * (
        (base_rate - pdf.outcome) ** 2
    ).mean()


def test_early_warning_ignores_future_observations(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    start_month = date(2023, 1, 1)
    value = F.col("current_value")
    perturbed_df = dataset.means().withColumn(
        "current_value",
        F.when(F.col("month") > start_month, value * 9).otherwise(value),
    )

    def predict_first_month(means_df):
        result = score_risk_model(
            means_df, dataset.table("config_indicators"), start_month
        )
        return collect_rows(
            result.where(F.col("month") == start_month), "indicator_id", "probability"
        )

    assert (
        predict_first_month(perturbed_df.repartition(3))
        == predict_first_month(dataset.means())
        != []
    )


def compute_auc(predictions):
    positives, negatives = (
        predictions.probability[predictions.downturn == label].to_numpy()
        for label in (1, 0)
    )
    return (1 + np.sign(positives[:, None] - negatives)).mean() / 2


def test_downturn_model_meets_auc_threshold(spark, sample_dir):
    result = to_pandas(panel.downturn_probability(spark, sample_dir)).sort_values(
        "month"
    )

    assert result.month.tolist() == [month(2022, n) for n in range(1, 43)]
    assert result.probability.between(0, 1).all() and result.downturn.isna().sum() == 6
    assert compute_auc(result) >= 0.8


def test_detects_synthetic_downturns_despite_edge_case_series(spark):
    cycle = np.sin(np.arange(96) / 4)
    rows = (
        series("RISES", 10 + cycle, START)
        + series("FALLS", -cycle, START)
        + series("FLAT", [0] * 96, START)
    )
    rows += (
        series("UNLISTED", -cycle, START)
        + series("SHORT", [1, None, 2], START)
        + series(None, cycle, START)
    )
    config_rows = [
        *map(listing, ["RISES", "FLAT", "SHORT", None]),
        listing("FALLS", None, LOWER_IS_RISKIER),
    ]
    labels_df = make_df(
        spark,
        DOWNTURN_LABELS,
        [(month(2015, n + 1), int(x > 0.5)) for n, x in enumerate(cycle)],
    )
    date_range = date(2020, 1, 1), date(2022, 12, 1)
    result = to_pandas(
        downturn_probability(
            make_df(spark, MEANS_SCHEMA, rows),
            config(spark, *config_rows),
            labels_df,
            *date_range,
        )
    )

    assert compute_auc(result) >= 0.9


def test_downturn_model_ignores_future_labels_and_observations(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    start = date(2022, 1, 1)
    end = date(2022, 6, 1)
    config_df = dataset.table("config_indicators")
    labels_df = dataset.table("downturn_labels")
    full_history_df = downturn_probability(
        dataset.means(), config_df, labels_df, start, end
    )
    past_labels_df = labels_df.where(F.col("label_month") < start)
    point_in_time_df = downturn_probability(
        dataset.means().where(F.col("month") <= end),
        config_df,
        past_labels_df,
        start,
        end,
    )

    assert collect_rows(full_history_df, "month", "probability") == collect_rows(
        point_in_time_df, "month", "probability"
    )


def test_nowcasts_outperform_forward_fill(spark, data_dir):
    result = panel.nowcast_missing_series(spark, data_dir).toArrow()

    assert_same_rows(
        result.drop_columns("nowcast"), run_sql(data_dir, UNPUBLISHED_FIGURES_SQL)
    )
    assert np.isfinite(result["nowcast"]).all()
    pdf = result.to_pandas().dropna().query("actual_value != 0")
    assert (pdf.nowcast / pdf.actual_value - 1).abs().median() < (
        (pdf.carried_value / pdf.actual_value - 1).abs().median()
    )


def test_nowcasts_ignore_rows_loaded_after_target_month(spark, odd_dir):
    measurements_df = Dataset(spark, odd_dir).measurements()
    target_month = date(2024, 3, 1)
    full_history_df = nowcast_missing_series(
        measurements_df, date(2024, 1, 1), date(2024, 12, 1)
    ).where(F.col("month") == target_month)
    point_in_time_df = nowcast_missing_series(
        measurements_df.where(F.col("loaded_at") < utc(2024, 4, 1)),
        target_month,
        target_month,
    )

    assert (
        collect_rows(full_history_df, "indicator_id", "nowcast")
        == collect_rows(point_in_time_df, "indicator_id", "nowcast")
        != []
    )


def test_latent_regimes_recover_true_states_and_persistence(spark):
    rng = np.random.default_rng(11)
    true_states = np.repeat(np.tile([0, 1, 2, 1], 5), 10)
    means_by_watchlist = {1: np.array([-0.6, 0.0, 0.6]), 2: np.array([0.2, 0.5, 0.9])}
    rows = [
        (watchlist_id, month(2000, step + 1), state_means[state] + rng.normal(0, 0.05))
        for watchlist_id, state_means in means_by_watchlist.items()
        for step, state in enumerate(true_states)
    ]
    rows += [
        (3, month(2000, 1), 0.4),
        *((4, month(2000, step), 0.0) for step in range(1, 140)),
    ]
    result = to_pandas(
        infer_latent_regimes(
            make_df(spark, "watchlist_id bigint, month date, stress double", rows)
        )
    )

    assert len(result) == len(rows) and result.notna().all(axis=None)
    for watchlist_id, state_means in means_by_watchlist.items():
        fitted = result[result.watchlist_id == watchlist_id].sort_values("month")
        assert (fitted.regime == np.array(REGIMES)[true_states]).mean() >= 0.98
        np.testing.assert_allclose(
            sorted(set(fitted.regime_stress)), state_means, atol=0.03
        )
        assert fitted[fitted.regime == "RISK_OFF"].to_risk_off.iloc[0] == pytest.approx(
            0.9, abs=0.03
        )


def test_latent_regimes_converge_or_raise(spark):
    noise = np.random.default_rng(3).uniform(-1, 1, (6, 40))
    rows = [
        (watchlist_id, month(2000, step + 1), value)
        for (watchlist_id, step), value in np.ndenumerate(noise)
    ]
    stress_df = make_df(spark, "watchlist_id bigint, month date, stress double", rows)
    default_rows, strict_rows = (
        collect_rows(infer_latent_regimes(stress_df, **options))
        for options in ({}, {"tolerance": 1e-10})
    )

    assert default_rows == [pytest.approx(row, abs=1e-3) for row in strict_rows]
    with pytest.raises(Exception, match="did not converge"):
        infer_latent_regimes(stress_df, max_steps=3).collect()


def test_latent_regimes_are_ordered_by_stress_and_have_valid_probabilities(
    spark, data_dir
):
    result = to_pandas(watchlists.latent_regimes(spark, data_dir))

    assert len(result) and not result.duplicated(["watchlist_id", "month"]).any()
    assert (
        result.stress.between(-1, 1).all()
        and result.probability.between(1 / 3, 1).all()
    )
    np.testing.assert_allclose(
        result.to_risk_on + result.to_neutral + result.to_risk_off, 1
    )
    for _, group in result.groupby("watchlist_id"):
        assert (
            group.sort_values("regime_stress")
            .regime.map(REGIMES.index)
            .is_monotonic_increasing
        )
