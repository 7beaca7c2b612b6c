"""Tests that batch jobs produce the same tables after interruptions, reruns or out-of-order input."""

import pytest

from riskvane import schemas
from riskvane.plans.build import initial_build, monthly_update
from riskvane.plans.layers import publish_layers
from riskvane.plans.revisions import (
    RevisedObservations,
    RevisedSignals,
    split_by_arrival,
)
from riskvane.plans.watchlists import raise_regime_alerts
from riskvane.queries.dataset import AS_OF, REFRESH_AS_OF, Dataset
from riskvane.queries.definitions import load_query_sql
from riskvane.storage import relations
from tests.support import (
    NAN,
    assert_same_rows,
    with_read_counter,
    make_df,
    month,
    observations,
    collect_rows,
    count_scanned_rows,
    run_sql,
    series,
    stopped_before_write,
    utc,
)


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def assert_matches_sql_definition(actual_df, dataset, query_name):
    expected = run_sql(dataset.folder, load_query_sql(query_name))
    assert_same_rows(
        actual_df.select(expected.column_names).toArrow(), expected, tolerance=0
    )


def test_rerun_completes_interrupted_initial_build(data, store):
    args = (
        store,
        data.table("config_lines"),
        data.table("provider_responses"),
        REFRESH_AS_OF,
    )
    with stopped_before_write(8):
        initial_build(*args)
    assert store.has(relations.MONTHLY_SCORECARD) and not store.has(
        relations.MONTHLY_DECISIONS
    )

    decisions_df, quality_report = initial_build(*args)
    assert_matches_sql_definition(decisions_df, data, "initial_build")
    assert quality_report.passed


def test_interrupted_update_preserves_decisions_and_rerun_reports_same_changes(
    data, store
):
    data.open(store, relations.OBSERVATIONS, relations.CONFIG_INDICATORS)
    published_rows = collect_rows(publish_layers(store, AS_OF))
    args = store, data.table("provider_responses"), REFRESH_AS_OF
    with stopped_before_write(4):
        monthly_update(*args)

    assert collect_rows(store.read(relations.MONTHLY_DECISIONS)) == published_rows
    assert_matches_sql_definition(monthly_update(*args), data, "monthly_update")


def test_revision_merge_is_order_independent_and_idempotent(data, store):
    table = RevisedObservations(store)
    table.initialize(data.table("observations"))
    early_df, late_df = split_by_arrival(data.table("revisions"), [utc(2024, 6, 1)])
    for batch_df in (late_df, early_df, early_df):
        table.apply(batch_df)

    assert_matches_sql_definition(table.read(), data, "merge_revisions")


def test_replaying_partially_applied_batch_repairs_signals(data, store):
    RevisedSignals(store, AS_OF).initialize(data.table("observations"))
    with stopped_before_write(2):
        RevisedSignals(store, AS_OF).apply(data.table("revisions"))

    restarted = RevisedSignals(store, AS_OF)
    restarted.initialize(data.table("observations"))
    restarted.apply(data.table("revisions"))
    assert_matches_sql_definition(restarted.read(), data, "incremental_signals")

    _, (changes_path,) = store.commits(relations.REVISED_SIGNALS).current()
    rewritten_ids = {
        name
        for (name,) in collect_rows(
            data.spark.read.parquet(changes_path), "indicator_id"
        )
    }
    assert "RISK_SPREAD" in rewritten_ids and "FLAT" not in rewritten_ids


def feed(spark, *revisions):
    return make_df(
        spark,
        schemas.REVISIONS,
        [(*row, utc(2025, 1, 1), utc(2025, 1, 2)) for row in revisions],
    )


def test_batch_and_rewritten_signals_are_each_read_once(paged_store):
    spark = paged_store.spark
    table = RevisedSignals(paged_store, AS_OF)
    table.initialize(observations(spark, series("A", range(1000))))
    batch_df, read_counter = with_read_counter(
        feed(spark, (1, "a", month(2023, 1), 5.0), (2, "a", month(2023, 2), 6.0))
    )
    table.apply(batch_df)
    initial_rows = 1000
    rewritten_rows = 1000
    rows_per_page = 100

    assert read_counter.value == 2
    assert (
        count_scanned_rows(paged_store, relations.REVISED_SIGNALS)
        <= initial_rows + rewritten_rows + rows_per_page
    )


def test_signals_handle_empty_batches_duplicate_revisions_and_missing_ids(spark, store):
    january, february = month(2023, 1), month(2023, 2)
    table = RevisedSignals(store, AS_OF)
    table.initialize(
        observations(
            spark, [*series("A", [1, 2]) * 2, *series("B", [3]), *series(None, [4])]
        )
    )
    table.apply(
        feed(
            spark,
            (1, " a", february, 3.0),
            (1, " a", february, 3.0),
            (2, None, january, 9.0),
            (3, "A", None, 9.0),
        )
    )
    table.apply(feed(spark))
    table.apply(feed(spark, (4, "B", january, NAN), (5, "", january, 7.0)))

    assert collect_rows(
        table.read(), "indicator_id", "month", "current_value", "mom_change_pct"
    ) == [
        (None, january, 4.0, None),
        ("", january, 7.0, None),
        ("A", january, 1.0, None),
        ("A", february, 3.0, 200.0),
    ]


def test_regime_alert_is_raised_once(spark, store):
    def collect_new_alerts(*regimes):
        decisions = [
            (1, month(2024, n), 1, 0.0, regime, "LOW")
            for n, regime in enumerate(regimes, 1)
        ]
        store.replace(
            relations.WATCHLIST_DECISIONS,
            make_df(spark, relations.WATCHLIST_DECISIONS.schema, decisions),
        )
        return collect_rows(raise_regime_alerts(store), "month", "regime")

    assert collect_new_alerts("RISK_ON", "NEUTRAL") == [(month(2024, 2), "NEUTRAL")]
    assert collect_new_alerts("RISK_ON", "NEUTRAL") == []
    assert collect_new_alerts("RISK_ON", "NEUTRAL", "RISK_OFF") == [
        (month(2024, 3), "RISK_OFF")
    ]
    assert store.read(relations.REGIME_ALERTS).count() == 2
