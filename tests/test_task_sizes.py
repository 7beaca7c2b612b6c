"""Tests that task count, rather than task size, scales with the input and that results are unchanged."""

import re
import uuid

import pytest

from riskvane.operators import joins
from riskvane.operators.explain import category_rollup
from riskvane.queries.catalog import get_all_queries
from riskvane.queries.definitions import load_query_sql
from riskvane.sources.tables import read_table
from riskvane.storage import commits, files, sizing
from tests.support import assert_same_rows, make_df, month, collect_rows, run_sql

SESSION_PARTITIONS = 7


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session that treats every input as large, with partition coalescing and broadcast joins disabled."""
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", SESSION_PARTITIONS)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_result_and_shuffle_partitions(session, data_dir, query_name, expected=None):
    """Assert that the result matches `expected` or the reference SQL, and no stage uses the session's partition count."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        actual = get_all_queries()[query_name](session, data_dir).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    task_counts = {
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    }

    assert (
        SESSION_PARTITIONS not in task_counts and max(task_counts) > SESSION_PARTITIONS
    )
    assert_same_rows(
        actual,
        run_sql(data_dir, load_query_sql(query_name)) if expected is None else expected,
    )


def test_task_and_bucket_counts_scale_with_input_size(spark, monkeypatch):
    counts = []
    for size in (2**20, 2**30, 2**33):
        monkeypatch.setattr(files, "input_size", lambda _, size=size: size)
        counts.append(
            (
                sizing.estimate_task_count(spark.range(0)),
                commits.Layout.for_size(("name",), size).buckets,
            )
        )

    assert counts == [(None, 1), (256, 128), (2048, 1024)]


def test_session_config_is_restored_after_failure(large, odd_dir):
    original_conf = large.conf.getAll
    with pytest.raises(RuntimeError), sizing.sized_for(
        read_table(large, odd_dir, "observations")
    ):
        assert large.conf.get("spark.sql.shuffle.partitions") == "8"
        raise RuntimeError("stopped on purpose")

    assert large.conf.getAll == original_conf


def test_ingest_excludes_replaced_series_without_sort_merge_join(large, odd_dir):
    live_df = get_all_queries()["stream_ingest_responses"](large, odd_dir)

    assert "ShuffledHashJoin" in get_executed_plan(
        live_df
    ) and "SortMergeJoin" not in get_executed_plan(live_df)
    assert_same_rows(
        live_df.toArrow(), run_sql(odd_dir, load_query_sql("stream_ingest_responses"))
    )


def test_merge_revisions_scales_shuffle_partitions_and_avoids_sort_merge_join(
    large, odd_dir, monkeypatch
):
    original_save = commits.Layout.save
    partition_counts = set()

    def spy_save(layout, rows, *args):
        partition_counts.add(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        original_save(layout, rows, *args)

    monkeypatch.setattr(commits.Layout, "save", spy_save)
    merged_df = get_all_queries()["merge_revisions"](large, odd_dir)

    assert partition_counts == {"8"} and "SortMergeJoin" not in get_executed_plan(
        merged_df
    )
    assert_same_rows(
        merged_df.toArrow(), run_sql(odd_dir, load_query_sql("merge_revisions"))
    )


def test_lineage_partially_aggregates_observations_before_shuffle(
    large, odd_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "SMALL_BYTES", 2**40)
    large.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan_above_scan = get_executed_plan(
        get_all_queries()["decision_lineage"](large, odd_dir)
    ).partition("observations.parquet")[0]

    assert "partial_count" in plan_above_scan.rpartition("Exchange")[2]


def test_lineage_scales_shuffle_partitions(large, odd_dir):
    assert_result_and_shuffle_partitions(large, odd_dir, "decision_lineage")


def test_hit_rates_scale_shuffle_partitions_with_hot_keys(large, odd_dir, monkeypatch):
    members_df = read_table(large, odd_dir, "watchlist_members").dropna()
    hot_keys_df = large.createDataFrame(
        joins.hot_keys(members_df, ["indicator_id"], 1).toArrow()
    )
    monkeypatch.setattr(joins, "hot_keys", lambda *_: hot_keys_df)

    assert not hot_keys_df.isEmpty()
    assert_result_and_shuffle_partitions(large, odd_dir, "watchlist_hit_rates")


def test_risk_model_scales_shuffle_partitions(spark, large, odd_dir, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(sizing, "SMALL_BYTES", 2**40)
        expected = get_all_queries()["score_risk_model"](spark, odd_dir).toArrow()

    assert_result_and_shuffle_partitions(large, odd_dir, "score_risk_model", expected)


def test_category_rollup_scales_shuffle_partitions(large, odd_dir):
    assert_result_and_shuffle_partitions(large, odd_dir, "category_rollup")


def test_category_rollup_counts_distinct_series_without_grouping_by_indicator_id(large):
    series_months = [
        ("A", "GROWTH", 1),
        ("A", "GROWTH", 1),
        ("A", "GROWTH", 3),
        ("A", "GROWTH", 13),
        ("A", None, 2),
    ]
    series_months += [("B", None, 3), ("B", None, 4)]
    rows = [
        (indicator_id, category, month(2023, month_num), -1, 2)
        for indicator_id, category, month_num in series_months
    ]
    schema = "indicator_id string, category string, month date, risk_score int, weight bigint"
    rollup_df = category_rollup(make_df(large, schema, rows))
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]", get_executed_plan(rollup_df)
    )

    def get_series_counts(condition):
        return collect_rows(
            rollup_df.filter(condition), "grain", "period_start", "series_count"
        )

    assert grouping_keys and not any("indicator_id" in keys for keys in grouping_keys)
    assert get_series_counts("all_categories") == [
        ("all", None, 2),
        *(
            ("month", month(2023, month_num), count)
            for month_num, count in [(1, 1), (2, 1), (3, 2), (4, 1), (13, 1)]
        ),
        *(
            ("quarter", month(2023, month_num), count)
            for month_num, count in [(1, 2), (4, 1), (13, 1)]
        ),
        ("year", month(2023, 1), 2),
        ("year", month(2024, 1), 1),
    ]
    assert get_series_counts(
        "NOT all_categories AND category IS NULL AND grain != 'month'"
    ) == [
        ("all", None, 2),
        ("quarter", month(2023, 1), 2),
        ("quarter", month(2023, 4), 1),
        ("year", month(2023, 1), 2),
    ]
    assert [count for *_, count in get_series_counts("category = 'GROWTH'")] == [1] * 8


def test_analog_months_scale_shuffle_partitions(large, odd_dir):
    assert_result_and_shuffle_partitions(large, odd_dir, "analog_months")


@pytest.mark.parametrize("broadcast_rows", [0, 500_000])
def test_incremental_signals_shuffle_observations_once_per_update(
    large, odd_dir, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(
        commits,
        "BUCKET_BYTES",
        files.size(large, f"{odd_dir}/observations.parquet") // 3,
    )
    original_save = commits.Layout.save
    shuffle_counts = []
    by_key_flags = []

    def spy_save(layout, rows, folder, options, by_key):
        if "revised_signals" in folder and folder.endswith(commits.CHANGES):
            shuffle_counts.append(
                get_executed_plan(rows)
                .partition("partial_sum")[2]
                .partition("Union")[0]
                .count("Exchange")
            )
        if "revised_signals" in folder or folder.endswith(commits.SNAPSHOT):
            by_key_flags.append(by_key)
        original_save(layout, rows, folder, options, by_key)

    monkeypatch.setattr(commits.Layout, "save", spy_save)
    signals_df = get_all_queries()["incremental_signals"](large, odd_dir)

    assert_same_rows(
        signals_df.toArrow(), run_sql(odd_dir, load_query_sql("incremental_signals"))
    )
    assert shuffle_counts == [1, 1] and by_key_flags == [True] * 4


def test_point_in_time_decisions_scale_shuffle_partitions(large, odd_dir):
    assert_result_and_shuffle_partitions(large, odd_dir, "point_in_time_decisions")
