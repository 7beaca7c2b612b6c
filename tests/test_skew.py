"""Tests for data skew handling, using low thresholds to trigger the code paths for very large groups."""

import random
import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from riskvane.operators import joins, revisions
from riskvane.operators.joins import (
    hot_keys,
    lookup_join,
    apply_bloom_filter,
    salted_join,
)
from riskvane.operators.outliers import compute_exact_medians, value_outliers
from riskvane.queries.dataset import Dataset
from riskvane.queries.definitions import load_query_sql
from riskvane.schemas import REVISIONS
from riskvane.storage.scratch import materialize
from tests.support import assert_same_rows, make_df, collect_rows, run_sql, utc


@pytest.fixture(scope="module")
def shuffling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def sides(shuffling):
    skewed_rows = [("hot", i % 300) for i in range(900)] + [
        ("cold", 1),
        ("alone", 2),
        (None, 3),
    ]
    lookup_rows = [
        ("hot", "x"),
        ("hot", "y"),
        ("cold", "z"),
        ("unused", "w"),
        (None, "v"),
    ]
    return make_df(shuffling, "key string, number int", skewed_rows), make_df(
        shuffling, "key string, label string", lookup_rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    skewed_df, lookup_df = sides
    salted_df = salted_join(
        skewed_df,
        lookup_df,
        ["key"],
        how,
        hot=hot_keys(skewed_df, ["key"], rows_per_slice=20),
    )

    assert collect_rows(salted_df) == collect_rows(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("identical", [False, True])
def test_salting_distributes_hot_key_across_partitions(sides, identical):
    skewed_df = sides[0].select("key").coalesce(1) if identical else sides[0]
    skewed_keys = hot_keys(skewed_df, ["key"], rows_per_slice=20)
    joined_df = salted_join(
        skewed_df, sides[1], ["key"], hot=skewed_keys, split_copies=identical
    )
    partition_sizes = Counter(collect_rows(joined_df, F.spark_partition_id()))

    assert partition_sizes.total() == 2 * 900 + 1
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


@pytest.mark.parametrize(("max_rows", "shuffled"), [(5, False), (4, True)])
def test_lookup_join_broadcasts_only_within_row_threshold(
    sides, monkeypatch, max_rows, shuffled
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", max_rows)
    skewed_df, lookup_df = sides
    joined_df = lookup_join(skewed_df, materialize(lookup_df), ["key"])

    assert (
        "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == shuffled
    assert collect_rows(joined_df) == collect_rows(skewed_df.join(lookup_df, "key"))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row_id
        for (row_id,) in collect_rows(
            apply_bloom_filter(spark.range(50_000), spark.range(0, 50_000, 10))
        )
    }

    assert candidate_ids >= set(range(0, 50_000, 10)) and len(candidate_ids) < 5050


def test_histogram_based_medians_are_exact(spark):
    rng = random.Random(4)
    samples = {
        "normal": [rng.gauss(0, 1) for _ in range(500)],
        "ties": [1.0] * 5 + [2.0] * 5,
        "extremes": [-1.7e308, 0.0, 5e-324, 5e-324, 1e-323, 1.7e308],
        "single": [3.0],
    }
    rows = [
        (name, value, count)
        for name in samples
        for value, count in Counter(samples[name]).items()
    ]
    medians_df = compute_exact_medians(
        make_df(spark, "indicator_id string, value double, count bigint", rows), bins=16
    )

    assert dict(collect_rows(medians_df)) == {
        name: statistics.median_low(values) for name, values in samples.items()
    }


def test_outliers_match_sql_when_series_exceed_task_row_limit(spark, sample_dir):
    outliers_df = value_outliers(
        Dataset(spark, sample_dir).measurements(), rows_per_task=130
    )

    assert not any("observations.parquet" in path for path in outliers_df.inputFiles())
    assert_same_rows(
        outliers_df.toArrow(),
        run_sql(sample_dir, load_query_sql("value_outliers")),
        tolerance=0,
    )


def test_skewed_revisions_with_same_release_time_are_split_into_ranges(
    shuffling, monkeypatch
):
    rng = random.Random(1)
    released_at = utc(2024, 3, 1)
    rows = [
        (
            n,
            "HOT" if n % 10 else f"S{n % 70}",
            date(2024, 1, 1),
            rng.choice([1.0, 2.0]),
            released_at,
        )
        for n in range(600)
    ]
    revisions_df = make_df(shuffling, REVISIONS, rows)
    expected = collect_rows(revisions.observation_versions(revisions_df)), collect_rows(
        revisions.find_large_corrections(revisions_df)
    )
    monkeypatch.setattr(revisions, "RELEASES_PER_RANGE", 20)

    range_sizes = Counter(
        collect_rows(
            revisions.assign_release_ranges(revisions_df),
            "indicator_id",
            "release_range",
        )
    )
    assert max(range_sizes.values()) < 600 / 4
    assert (
        collect_rows(revisions.observation_versions(revisions_df)),
        collect_rows(revisions.find_large_corrections(revisions_df)),
    ) == expected
