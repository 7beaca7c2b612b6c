"""Tests that the backtest shuffles only rows that can affect a watchlist and computes each series' signals once."""

import re

import pytest

from riskvane.operators import backtest, joins
from riskvane.queries.definitions import load_query_sql
from riskvane.queries.markets import regime_backtest
from tests.odd_tables import write_tables
from tests.support import (
    assert_same_rows,
    make_df,
    listing,
    month,
    collect_rows,
    run_sql,
    utc,
)


@pytest.fixture
def salted(spark, monkeypatch):
    """Return a session with auto-broadcast disabled, and treat a series on two or more watchlists as a hot key."""
    original_hot_keys = joins.hot_keys
    monkeypatch.setattr(
        joins, "hot_keys", lambda df, keys: original_hot_keys(df, keys, 1)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def test_signals_are_computed_once_for_hot_and_non_hot_keys(salted, odd_dir):
    result_df = regime_backtest(salted, odd_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    plan_after_last_shuffle = plan.partition("Exchange hashpartitioning")[0]

    assert plan.count("observations.parquet") == 1
    assert re.search(r"BroadcastHashJoin \[month", plan_after_last_shuffle)
    assert_same_rows(
        result_df.toArrow(), run_sql(odd_dir, load_query_sql("regime_backtest"))
    )


def test_irrelevant_rows_are_filtered_before_computing_signals(
    spark, tmp_path, monkeypatch
):
    january, february, march = (month(2024, number) for number in (1, 2, 3))
    before_cutoff = utc(2024, 2, 29, 23, 59, 59)
    at_cutoff = utc(2024, 3, 1)
    relevant_rows = [(" a", january.replace(day=31), 1.0, before_cutoff)] * 2
    unavailable_rows = [
        ("A", january, 2.0, at_cutoff),
        ("A", january, 3.0, None),
        ("A", february, 4.0, before_cutoff),
    ]
    unscored_rows = [
        (name, january, 5.0, before_cutoff)
        for name in ("INACTIVE", "ON_NO_LIST", "UNLISTED", None)
    ]
    tables = {
        "observations": [*relevant_rows, *unavailable_rows, *unscored_rows],
        "config_indicators": [
            *map(listing, ("A", "A", "ON_NO_LIST", None)),
            listing("INACTIVE", active=False),
        ],
        "watchlist_members": [
            (1, "A"),
            (1, "A"),
            (2, "INACTIVE"),
            (2, "UNLISTED"),
            (2, None),
            (None, "A"),
        ],
        "market_prices": [("T", february, 10.0), ("T", march, 13.0)],
        "config_tickers": [("T", "A share", "STOCKS", True)],
    }
    original_signals_fn = backtest.signals_known_later
    captured_rows = []

    def capture_input_rows(measurements_df, *args):
        captured_rows.extend(collect_rows(measurements_df, "indicator_id", "value"))
        return original_signals_fn(measurements_df, *args)

    monkeypatch.setattr(backtest, "signals_known_later", capture_input_rows)
    regimes = collect_rows(
        regime_backtest(spark, write_tables(tmp_path, tables)),
        "watchlist_id",
        "month",
        "regime",
    )

    assert regimes == [(None, march, None), (1, march, "RISK_ON"), (2, march, None)]
    assert captured_rows == [("A", 1.0)] * 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_single_pass_salted_join_matches_unsalted_join(salted, how):
    names = ["hot"] * 9 + ["plain", "", "alone", "missing", "missing", None, None]
    df = make_df(
        salted,
        "name string, amount int",
        [(name, i % 3) for i, name in enumerate(names)],
    )
    lookup_df = make_df(
        salted,
        "name string, score int",
        [("hot", 1), ("hot", 1), ("plain", 2), ("", 3), (None, 4)],
    )
    joined_df = joins.salted_join(df, lookup_df, ["name"], how, single_pass=True)

    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "name", how))
