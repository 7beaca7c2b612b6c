"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from riskvane.operators.revisions import observation_versions
from riskvane.queries.catalog import get_all_queries
from riskvane.sources.tables import read_table

NATIVE_QUERIES = [
    "five_year_decisions",
    "risk_scores",
    "threshold_sweep",
    "category_rollup",
    "point_in_time_decisions",
    "pivotal_indicators",
    "monthly_memo",
    "lead_lag_screen",
    "returns_by_regime",
    "prices_with_known_indicators",
    "ticker_indicator_betas",
    "series_forecasts",
]


@pytest.fixture(scope="module")
def plan_of(spark, odd_dir):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return (
        lambda name: get_all_queries()[name](session, odd_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def extract_shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"- Exchange hashpartitioning\((.*?), \d+\)", plan)
    ]


@pytest.mark.parametrize("name", NATIVE_QUERIES)
def test_native_queries_avoid_python_udfs_cross_joins_and_single_partitions(
    plan_of, name
):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )


def test_column_pruning_filter_pushdown_and_partial_aggregation_precede_shuffle(
    plan_of,
):
    plan = plan_of("monthly_history")
    before_first_shuffle = plan.rpartition("Exchange")[2]

    assert "partial_sum" in before_first_shuffle
    assert re.search(
        r"PushedFilters: \[.*IsNotNull\(observation_date\)", before_first_shuffle
    )
    assert (
        "ReadSchema: struct<indicator_id:string,observation_date:date,value:double>"
        in before_first_shuffle
    )
    assert len(extract_shuffle_keys(plan)) == 2 and plan.count("Window [") == 1


def test_join_normalizes_ids_once(plan_of):
    assert plan_of("five_year_decisions").count("upper(") == 1


@pytest.mark.parametrize(
    "name", ["five_year_decisions", "threshold_sweep", "category_rollup"]
)
def test_scoring_reuses_series_partitioning(plan_of, name):
    observation_shuffles = 2
    config_shuffles = 2
    result_shuffles = 1

    assert (
        len(extract_shuffle_keys(plan_of(name)))
        == observation_shuffles + config_shuffles + result_shuffles
    )


@pytest.mark.parametrize("name", ["decision_drivers", "audit_sample"])
def test_rankings_use_partial_window_group_limit(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "point_in_time_decisions",
        "config_change_impact",
        "pivotal_indicators",
        "audit_sample",
    ],
)
def test_observations_are_scanned_once(plan_of, name):
    assert plan_of(name).count("observations.parquet") == 1


def test_as_of_join_does_not_shuffle_prices(plan_of):
    assert not any(
        "ticker" in keys
        for keys in extract_shuffle_keys(plan_of("prices_with_known_indicators"))
    )
    assert "SortMergeJoin" not in plan_of("prices_with_known_indicators")


def test_scoring_does_not_reshuffle_unskewed_signals(plan_of):
    observation_shuffles, config_shuffles = 2, 1

    assert (
        len(extract_shuffle_keys(plan_of("risk_scores")))
        == observation_shuffles + config_shuffles
    )


def test_lead_lag_screen_reads_materialized_history_without_rescanning_observations(
    plan_of,
):
    assert "observations.parquet" not in plan_of("lead_lag_screen")


def test_pair_search_passes_only_required_columns_to_map_in_arrow(plan_of):
    columns = re.search(r"MapInArrow \w+\((.*?)\)", plan_of("correlated_series_pairs"))[
        1
    ]

    assert re.sub(r"#\d+", "", columns) == "tile, side, band, indicator_id, path"


def test_unskewed_observation_versions_use_single_scan_and_no_join(spark, odd_dir):
    versions_df = observation_versions(read_table(spark, odd_dir, "revisions"))
    plan = versions_df._jdf.queryExecution().executedPlan().toString()

    assert (
        plan.count("FileScan") == 1
        and "Join" not in plan
        and plan.count("Exchange") == 2
    )
