"""Tests for monthly memo generation."""

from riskvane import schemas
from riskvane.operators.memo import build_monthly_memos
from riskvane.operators.scoring import compute_weighted_scores
from riskvane.operators.signals import compute_signal_history
from riskvane.queries import watchlists
from riskvane.queries.definitions import load_query_sql
from tests.support import (
    MEANS_SCHEMA,
    assert_same_rows,
    config,
    make_df,
    listing,
    collect_rows,
    run_sql,
    series,
)


def test_memo_reports_decision_top_drivers_and_monthly_change(spark):
    latest_values = {"SOARS": 150, "RISES": 120, "CREEPS": 101, "EASES": 80}
    means_df = make_df(
        spark,
        MEANS_SCHEMA,
        [
            row
            for name, value in latest_values.items()
            for row in series(name, [100] * 12 + [value])
        ],
    )
    scores_df = compute_weighted_scores(
        compute_signal_history(means_df), config(spark, *map(listing, latest_values))
    )
    members_df = make_df(
        spark, schemas.WATCHLIST_MEMBERS, [(7, name) for name in latest_values]
    )
    first, second, *_, last = (
        memo
        for _, memo in collect_rows(
            build_monthly_memos(scores_df, members_df), "month", "memo"
        )
    )

    assert first.endswith(
        "Scored without a yearly change to go by: 4. This is the list's first decision."
    )
    assert second.endswith(
        "held; the score is unchanged and the number of adverse indicators is unchanged."
    )
    assert last == (
        "In January 2024, watchlist 7 is risk-off with medium confidence, at a mean score of -1.00."
        " Scored indicators: 4, of which 3 adverse and 1 favourable."
        " The heaviest drag is SOARS, at +50.0% on the year."
        " The strongest support is EASES, at -20.0% on the year."
        " Since December 2023 the regime has turned from risk-on; the score is down from 1.00"
        " and the number of adverse indicators is up from 0."
    )


def test_every_decision_has_a_memo(spark, data_dir):
    memos = watchlists.monthly_memo(spark, data_dir).toArrow()
    decisions = run_sql(data_dir, load_query_sql("watchlist_decisions"))

    assert_same_rows(
        memos.drop_columns("memo"), decisions.drop_columns("indicator_count")
    )
    assert all(
        memo.startswith("In ") and "null" not in memo
        for memo in memos["memo"].to_pylist()
    )
