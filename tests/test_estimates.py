"""Tests that compare sketch-based estimates and samples with exact results."""

import math

import numpy as np
import pandas as pd

from riskvane.operators.profiling import audit_sample
from riskvane.queries import explain, quality
from riskvane.queries.dataset import Dataset
from riskvane.queries.definitions import load_query_sql
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    run_sql,
    to_pandas,
)

EXACT_SERIES_COUNTS_SQL = f"""
    SELECT
        source,
        grain,
        CASE WHEN grain != 'all' THEN date_trunc(grain, observation_date)::DATE END AS period_start,
        count(*) AS row_count,
        count(DISTINCT indicator_id) AS series
    FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM ({load_query_sql("clean_observations")}))
    WHERE indicator_id IS NOT NULL AND source IS NOT NULL
    GROUP BY ALL
"""


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    grouped_changes = (
        run_sql_definition(data_dir, "risk_scores")
        .dropna(subset="yoy_change_pct")
        .groupby(["month", "category"])
    )
    result = to_pandas(explain.approx_change_quantiles(spark, data_dir)).set_index(
        ["month", "category"]
    )

    assert result.change_count.to_dict() == grouped_changes.size().to_dict()
    for key, group in grouped_changes:
        sorted_changes = np.sort(group.yoy_change_pct)
        count = len(group)
        for percentile in (5, 25, 50, 75, 95):
            min_rank = max(math.floor((percentile - 1) / 100 * count), 1)
            max_rank = min(math.ceil((percentile + 1) / 100 * count) + 1, count)
            assert (
                sorted_changes[min_rank - 1]
                <= result.at[key, f"p{percentile:02d}"]
                <= sorted_changes[max_rank - 1]
            )


def test_series_counts_are_within_five_percent(spark, data_dir):
    approx = quality.approx_series_counts(spark, data_dir).toArrow()
    exact = run_sql(data_dir, EXACT_SERIES_COUNTS_SQL)

    assert_same_rows(
        approx.drop_columns("series_estimate"), exact.drop_columns("series")
    )
    joined = approx.to_pandas().merge(exact.to_pandas())
    assert len(joined) == len(exact)
    np.testing.assert_allclose(joined.series_estimate, joined.series, rtol=0.05)


def test_sample_draws_twenty_input_rows_per_stratum_without_bias(spark, data_dir):
    stratum_cols = ["source", "year"]
    population = run_sql_definition(data_dir, "measurements")[
        ["source", "indicator_id", "observation_date", "value"]
    ]
    population = population.dropna().drop_duplicates()
    dates = pd.to_datetime(population.observation_date).dt
    population = population.assign(year=dates.year, early=dates.month <= 6)
    sizes = population.groupby(stratum_cols).size()
    early_share = population.groupby(stratum_cols).early.mean()
    sample = to_pandas(quality.audit_sample(spark, data_dir))
    matched = sample.merge(population)

    assert len(matched) == len(sample) and not sample.duplicated().any()
    assert sample.groupby(stratum_cols).size().equals(sizes.clip(upper=20))
    assert sample.groupby(stratum_cols).stratum_size.max().equals(sizes)
    std_dev = math.sqrt((sizes.clip(upper=20) * early_share * (1 - early_share)).sum())
    assert (
        abs(matched.early.sum() - (sizes.clip(upper=20) * early_share).sum())
        <= 4 * std_dev
    )


def test_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    df = Dataset(spark, odd_dir).measurements()
    sample = collect_rows(audit_sample(df))

    assert (
        sample
        == collect_rows(audit_sample(df.repartition(5)))
        != collect_rows(audit_sample(df, seed=1))
    )
