"""Tests comparing panel models with brute-force reference implementations."""

import random
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from riskvane.models import clusters
from riskvane.models.clusters import cluster_series
from riskvane.models.similarity import choose_lsh_params, correlated_series_pairs
from riskvane.operators.mirrors import connected_components
from riskvane.queries import panel
from riskvane.queries.dataset import Dataset
from tests.support import (
    run_sql_definition,
    make_df,
    month,
    observations,
    collect_rows,
    series,
    to_pandas,
)

START = date(2022, 1, 1)


def load_complete_series(data_dir, months):
    history = run_sql_definition(data_dir, "monthly_history")
    return history.pivot(index="indicator_id", columns="month", values="current_value")[
        months
    ].dropna()


def standardize_series(series_pdf):
    non_constant = series_pdf[series_pdf.nunique(axis=1) > 1]
    return non_constant.sub(non_constant.mean(axis=1), axis=0).div(
        non_constant.std(axis=1, ddof=0), axis=0
    )


def test_common_factor_is_the_first_singular_vector(spark, data_dir):
    series_pdf = standardize_series(
        load_complete_series(data_dir, [month(2022, n) for n in range(1, 37)])
    )
    _, singular_values, vt = np.linalg.svd(series_pdf)
    expected = vt[0] * np.sign(vt[0][np.abs(vt[0]).argmax()])
    result = to_pandas(panel.common_factor(spark, data_dir)).sort_values("month")

    assert result.month.tolist() == list(series_pdf.columns)
    np.testing.assert_allclose(result.factor, expected, atol=1e-10)
    np.testing.assert_allclose(
        result.explained_share, singular_values[0] ** 2 / series_pdf.size
    )
    assert set(result.series_count) == {len(series_pdf)}


def test_clusters_are_compact_and_converged(spark, data_dir):
    series_pdf = standardize_series(
        load_complete_series(data_dir, [month(2022, n) for n in range(1, 37)])
    )
    result = (
        to_pandas(panel.series_clusters(spark, data_dir))
        .set_index("indicator_id")
        .sort_index()
    )

    assert result.index.equals(series_pdf.index) and set(result.cluster) == set(
        range(6)
    )
    centroids = series_pdf.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(series_pdf.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance,
        distances[np.arange(len(series_pdf)), result.cluster],
        atol=1e-10,
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.98
    assert (result.distance**2).sum() <= (
        (series_pdf - series_pdf.mean()) ** 2
    ).to_numpy().sum() / 2


def test_clusters_ignore_row_order_and_partitioning(spark, sample_dir):
    measurements_df = Dataset(spark, sample_dir).measurements()
    baseline_df = cluster_series(measurements_df, START)
    repartitioned_df = cluster_series(measurements_df.repartition(7), START)

    assert collect_rows(baseline_df, "indicator_id", "cluster") == collect_rows(
        repartitioned_df, "indicator_id", "cluster"
    )


@pytest.mark.parametrize(("distinct_paths", "clusters"), [(1, 1), (3, 3), (8, 6)])
def test_near_duplicate_series_produce_expected_cluster_count(
    spark, distinct_paths, clusters
):
    rows = [
        row
        for i in range(16)
        for row in series(f"S{i}", [0, 1 + i % distinct_paths / 1000, 2, 3], START)
    ]
    result = to_pandas(cluster_series(observations(spark, rows), START, months=4))

    assert set(result.cluster) == set(range(clusters))


def test_correlated_pairs_match_brute_force(spark, sample_dir):
    series_pdf = load_complete_series(sample_dir, [month(2022, n) for n in range(37)])
    correlations = (
        standardize_series(series_pdf.diff(axis=1).iloc[:, 1:])
        .T.corr()
        .stack()
        .rename_axis(["first", "second"])
    )
    expected = (
        correlations[correlations >= 0.98]
        .to_frame("value")
        .query("first < second")
        .value
    )
    actual = collect_rows(panel.correlated_series_pairs(spark, sample_dir))

    assert actual and [row[:2] for row in actual] == sorted(expected.index)
    assert [row[2] for row in actual] == pytest.approx(expected.sort_index().tolist())


def test_splitting_oversized_lsh_bucket_returns_each_pair_once(spark):
    rng = np.random.default_rng(3)
    base_values = rng.normal(size=37).round(3)
    copy_ids = [f"COPY{i:02d}" for i in range(40)]
    rows = [
        row
        for scale, name in enumerate(copy_ids, 1)
        for row in series(name, base_values * scale, START)
    ]
    rows += [
        row
        for i in range(80)
        for row in series(f"NOISE{i}", rng.normal(size=37), START)
    ]
    rows += series("OPPOSITE", -base_values, START) + series("LINE", range(37), START)
    pairs_df = correlated_series_pairs(observations(spark, rows), START, block_size=15)

    assert collect_rows(pairs_df, "first_id", "second_id") == list(
        combinations(copy_ids, 2)
    )


def test_lsh_params_bound_bucket_size_at_scale():
    bits, bands = choose_lsh_params(10**9, threshold=0.98, miss_chance=1e-4)

    assert 10**9 / 2**bits <= 64 and bands < 50


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = [f"C{i:03d}" for i in range(150)]
    random.Random(5).shuffle(chain)
    leaves = [f"S{i:03d}" for i in range(100)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "Z") for leaf in leaves),
        ("Y", "X"),
        ("Y", "X"),
    ]
    edges_df = make_df(
        spark,
        "node string, neighbour string",
        [(max(edge), min(edge)) for edge in edges],
    )

    expected = (
        dict.fromkeys(chain, "C000")
        | dict.fromkeys([*leaves, "Z"], "S000")
        | dict.fromkeys("XY", "X")
    )
    assert collect_rows(connected_components(edges_df)) == sorted(expected.items())


def test_clustering_raises_on_non_convergence(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(clusters, "_MAX_PASSES", 0)

    with pytest.raises(ArithmeticError, match="did not settle"):
        panel.series_clusters(spark, odd_dir)
