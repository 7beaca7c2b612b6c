"""Tests that compare query results on small tables with hand-calculated expected rows."""

import math
from datetime import date

import pytest
from pytest import approx

from riskvane.queries.catalog import get_all_queries
from riskvane.rules import LOWER_IS_RISKIER
from tests.odd_tables import write_tables
from tests.support import (
    NAN,
    listing,
    month,
    make_response,
    make_response_body,
    collect_rows,
    series,
    utc,
)

DEC, JAN, FEB, MAR, APR = (month(2024, month_num) for month_num in range(5))
EARLY, LATE = utc(2024, 2, 1), utc(2024, 3, 1)


def make_query_runner(spark, data_dir, **tables):
    path = write_tables(data_dir, tables)
    return lambda query_name, condition="true": collect_rows(
        get_all_queries()[query_name](spark, path).filter(condition)
    )


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    """Return a query runner over three series with known risk scores.

    All series score +1 through 2023. From January 2024, A scores -2, -1, 0; B scores -2, missing, +1;
    and C, which has a duplicate config entry, scores +1.

    Observations are loaded on the 10th of the following month, except B's January observation,
    which is loaded at 00:00 UTC on March 1.
    """
    rows = series("A", [100] * 12 + [120, 105, 95]) + series(
        "B", [100] * 12 + [80, None, 110]
    )
    rows += series("C", [-2] * 12 + [-1])

    def get_load_time(indicator_id, day):
        return (
            LATE
            if (indicator_id, day) == ("B", JAN)
            else utc(*month(day.year, day.month + 1).timetuple()[:2], 10)
        )

    return make_query_runner(
        spark,
        tmp_path_factory.mktemp("scored"),
        observations=[
            (indicator_id, day, value, get_load_time(indicator_id, day))
            for indicator_id, day, value in rows
        ],
        config_indicators=[
            listing("A"),
            listing("B", "GROWTH", LOWER_IS_RISKIER),
            *[listing("C", "CREDIT")] * 2,
        ],
        watchlist_members=[
            (1, "A"),
            (1, "C"),
            (1, "C"),
            (1, None),
            (2, "B"),
            (3, "a"),
            (3, "unknown"),
        ],
        downturn_labels=[(DEC, 1), (JAN, 1), (FEB, 0), (MAR, 0)],
        market_prices=series("T", [100, 110, 55, 66, None, 121], JAN)
        + series("G", [100, 104], MAR),
        config_tickers=[
            ("T", None, "STOCKS", True),
            ("T", None, "STOCKS", True),
            ("G", None, "METALS", True),
        ],
    )


@pytest.fixture(scope="module")
def restated(spark, tmp_path_factory):
    """Return a query runner over observations with multiple values, including ties and nulls in every sort key."""
    jobless_rows = [
        (JAN, 9.0, None, "Z"),
        (JAN, 1.0, EARLY, "Y"),
        (JAN, 3.0, EARLY, "Y"),
        (JAN, 3.0, EARLY, "X"),
    ]
    jobless_rows += [
        (JAN, 3.0, EARLY, None),
        (date(2024, 1, 9), NAN, LATE, "X"),
        (DEC, 2.0, LATE, "X"),
    ]
    releases = [
        (1, 5.0, EARLY),
        (3, 7.0, EARLY),
        (3, 7.0, EARLY),
        (2, 7.0, LATE),
        (4, None, LATE),
        (5, NAN, LATE),
    ]
    return make_query_runner(
        spark,
        tmp_path_factory.mktemp("restated"),
        observations=[("JOBLESS_RATE", *row) for row in jobless_rows]
        + series("GAPS", [4, None, None, 0, 6], JAN),
        revisions=[
            (revision_id, "a", JAN, value, ts, ts)
            for revision_id, value, ts in releases
        ]
        + [(6, "A", FEB, 1.0, LATE, LATE)],
        market_prices=[("T", FEB, 1.0), ("T", APR, 2.0)],
        config_indicators=[
            listing("JOBLESS_RATE"),
            listing("GAPS"),
            listing("NEW", provider_id="JOBLESS_RATE"),
        ],
        provider_responses=[
            make_response(
                1,
                "JOBLESS_RATE",
                make_response_body(
                    ("2023-12-01", "2"), ("2024-01-01", "3"), ("2024-02-01", "4")
                ),
            )
        ],
    )


@pytest.fixture(scope="module")
def long_series(spark, tmp_path_factory):
    """Return a query runner over multi-year series with known leads and seasonality.

    LEAD leads unemployment by two months and stocks by one. Ten configured series spike each January
    after their first year.
    """
    cyclic_values = [100 + i * i % 17 for i in range(40)]
    start = month(2020, 1)
    rows = series("LEAD", cyclic_values, start) + series(
        "JOBLESS_RATE", cyclic_values, month(2020, 3)
    )
    rows += series("FLAT", [5] * 40, month(2020, 3))
    for indicator_id, length in (("SEASONAL", 24), ("TOO_SHORT", 23)):
        rows += series(
            indicator_id, [i + 12 * (i % 12 == 0) for i in range(length)], start
        )
    for series_num in range(10):
        rows += series(
            f"S{series_num}",
            [100] * 12
            + [120]
            + [100] * 11
            + [120, 100, 100]
            + [100] * (series_num > 0),
            start,
        )
    return make_query_runner(
        spark,
        tmp_path_factory.mktemp("long"),
        observations=rows,
        config_indicators=[listing(f"S{series_num}") for series_num in range(10)],
        market_prices=series("T", cyclic_values, month(2020, 2)),
        config_tickers=[("T", None, "STOCKS", True)],
    )


def test_caveats_count_missing_negative_and_stale_base_values(scored):
    assert scored("decision_caveats")[-4:] == [
        (DEC, 3, 3, 0, 0, 1.0, "RISK_ON", None, None),
        (JAN, 3, 0, 1, 0, -0.5, "NEUTRAL", -2.0, "RISK_OFF"),
        (FEB, 1, 0, 0, 0, -1.0, "RISK_OFF", -1.0, "RISK_OFF"),
        (MAR, 2, 0, 0, 1, 0.5, "RISK_ON", 0.0, "NEUTRAL"),
    ]


def test_decision_drivers_break_ties_by_indicator_id(scored):
    assert scored("decision_drivers") == [
        (JAN, "GROWTH", 1, "A", 20.0, -2, 120.0),
        (JAN, "GROWTH", 2, "B", 20.0, -2, 80.0),
        (FEB, "GROWTH", 1, "A", 5.0, -1, 105.0),
    ]


def test_lineage_traces_base_value_across_missing_month(scored):
    assert scored("decision_lineage", f"month IN (DATE '{DEC}', DATE '{MAR}')") == [
        (DEC, "current", None, 3, 3, utc(2024, 1, 10), utc(2024, 1, 10)),
        (MAR, "base", None, 2, 2, utc(2023, 3, 10), utc(2023, 4, 10)),
        (MAR, "current", None, 2, 2, utc(2024, 4, 10), utc(2024, 4, 10)),
    ]


def test_strong_change_threshold_is_exclusive_and_lag_can_change_regime(scored):
    sweep_results = {row[:3]: row[3:] for row in scored("threshold_sweep")}

    assert sweep_results[12, 20, JAN] == (0.0, "NEUTRAL", "LOW", False)
    assert sweep_results[1, 10, FEB] == (1.0, "RISK_ON", "MEDIUM", True)


def test_category_rollup_counts_duplicate_config_entries(scored):
    assert scored("category_rollup", "grain = 'all'") == [
        ("all", None, False, "CREDIT", 26, 1, 1.0, 0.0),
        ("all", None, False, "GROWTH", 29, 2, 20 / 29, 3 / 29),
        ("all", None, True, None, 55, 3, 46 / 55, 3 / 55),
    ]


def test_score_transitions_exclude_gaps_and_duplicate_config_entries(scored):
    assert scored("score_transitions") == [
        ("CREDIT", 1, 1, 12, 1.0),
        ("GROWTH", -2, -1, 1, 1.0),
        ("GROWTH", -1, 0, 1, 1.0),
        ("GROWTH", 1, -2, 2, 2 / 24),
        ("GROWTH", 1, 1, 22, 22 / 24),
    ]


def test_month_without_decision_ends_regime_spell(scored):
    assert scored("regime_spells", "watchlist_id = 2") == [
        (2, month(2023, 1), DEC, "RISK_ON", 12, 1.0, 1.0, "RISK_OFF"),
        (2, JAN, JAN, "RISK_OFF", 1, -2.0, -2.0, None),
        (2, MAR, MAR, "RISK_ON", 1, 1.0, 1.0, None),
    ]


def test_pivotal_indicators_include_opposing_members_and_skip_single_member_watchlists(
    scored,
):
    assert scored("pivotal_indicators") == [
        (1, JAN, "A", 0.0, "NEUTRAL", 1.0, "RISK_ON"),
        (1, JAN, "C", 0.0, "NEUTRAL", -2.0, "RISK_OFF"),
    ]


def test_watchlist_predicting_all_evaluable_downturns_has_full_recall(scored):
    assert scored("watchlist_hit_rates") == [
        (1, 3, 1, 1, 1, 0, 0.0, 0.0),
        (2, 2, 1, 1, 1, 1, 1.0, 1.0),
    ]


def test_misspelt_ids_include_only_near_matches_of_observed_series(scored):
    assert scored("misspelt_ids") == [("watchlist_members", "a", "A", 1)]


def test_single_late_load_affects_only_max_publication_lag(scored):
    assert scored("publication_lags") == [
        ("A", 15, 40, 40, 40),
        ("B", 14, 40, 40, 60),
        ("C", 13, 40, 40, 40),
    ]


def test_returns_are_grouped_by_previous_month_regime(scored):
    assert scored("returns_by_regime") == [
        ("METALS", "RISK_ON", 1, 1, 4.0, None, 1.0),
        ("STOCKS", "NEUTRAL", 1, 1, 10.0, None, 1.0),
        ("STOCKS", "RISK_OFF", 1, 1, -50.0, None, 0.0),
        ("STOCKS", "RISK_ON", 1, 1, 20.0, None, 1.0),
    ]


def test_max_drawdown_is_retained_after_price_recovery(scored):
    assert [row[2:] for row in scored("ticker_risk", "ticker = 'T'")] == [
        (100.0, 0.0, 0.0, None),
        (110.0, 0.0, 0.0, None),
        (110.0, -50.0, -50.0, None),
        (110.0, -40.0, -50.0, None),
        (121.0, 0.0, -50.0, None),
    ]


def test_volatility_requires_six_returns(spark, tmp_path):
    prices = series("T", [1, 2, 1, 2, 1, 2, 1])
    tickers = [("T", None, None, True)]
    risk_rows = make_query_runner(
        spark, tmp_path, market_prices=prices, config_tickers=tickers
    )("ticker_risk")

    assert [row[-1] for row in risk_rows] == [None] * 6 + [
        approx(75 * math.sqrt(6 / 5 * 12))
    ]


def test_backtest_excludes_observation_loaded_exactly_at_month_start(scored):
    rows = scored("regime_backtest")

    assert rows[:3] == [
        (1, FEB, "RISK_ON", 10.0, approx(1.1), approx(31 / 30), 0.0),
        (
            1,
            MAR,
            "NEUTRAL",
            approx(-50 / 3),
            approx(1.1 * 5 / 6),
            approx(31 / 36),
            approx(-50 / 3),
        ),
        (1, APR, "RISK_OFF", 2.0, approx(0.935), approx(0.93), approx(-15)),
    ]
    assert [row[2] for row in rows[3:]] == ["RISK_ON", None, None, None, None, None]


def test_source_conflicts_compare_latest_value_per_non_null_source(restated):
    assert restated("source_disagreement") == [
        ("JOBLESS_RATE", JAN, 3, 3.0, 9.0, "X", "Z")
    ]


def test_compaction_prefers_latest_load_then_highest_value_then_first_source(restated):
    assert restated("compact_observations", "row_count > 1") == [
        ("JOBLESS_RATE", JAN, 3.0, EARLY, "X", 5)
    ]


def test_month_end_values_ignore_nan(restated):
    assert restated("month_end_values")[-1] == ("JOBLESS_RATE", JAN, JAN, 3.0, None)


def test_calendar_signals_forward_fill_gaps_and_return_null_change_for_zero_base(
    restated,
):
    assert [
        row[2:] for row in restated("calendar_signals", "indicator_id = 'GAPS'")
    ] == [
        (4.0, 0, None, None, None),
        (4.0, 1, 0.0, None, None),
        (4.0, 2, 0.0, None, None),
        (0.0, 0, -100.0, -100.0, None),
        (6.0, 0, None, 50.0, None),
    ]


def test_observation_versions_skip_unchanged_values_and_keep_zero_length_intervals(
    restated,
):
    assert restated("observation_versions") == [
        ("A", JAN, 1, 1, 5.0, EARLY, EARLY),
        ("A", JAN, 2, 3, 7.0, EARLY, LATE),
        ("A", JAN, 3, 4, None, LATE, None),
        ("A", FEB, 1, 6, 1.0, LATE, None),
    ]


def test_unrevised_observation_has_revision_size_zero(restated):
    assert restated("revision_sizes") == [("A", 2, 1, 0, 1.0, 2.0)]


def test_refresh_diff_marks_date_with_extra_stored_values_as_changed(restated):
    assert restated("refresh_diff") == [
        ("GAPS", "lost", 3, 0, 0, 0),
        ("JOBLESS_RATE", "kept", 0, 1, 1, 1),
        ("NEW", "new", 0, 3, 0, 0),
    ]


def test_as_of_join_ignores_loads_at_cutoff_and_late_older_observations(restated):
    assert restated("prices_with_known_indicators") == [
        ("T", FEB, 1.0, None, None, None, None),
        ("T", APR, 2.0, JAN, 3.0, None, None),
    ]


def test_analog_months_require_ten_series_and_break_ties_by_latest_month(long_series):
    assert long_series("analog_months") == [
        (month(2022, 1), 1, month(2021, 1), 10, 2.0),
        (month(2022, 2), 1, month(2021, 2), 10, 0.0),
        (month(2022, 2), 2, month(2021, 1), 10, 2.0),
        (month(2022, 3), 1, month(2021, 3), 10, 0.0),
        (month(2022, 3), 2, month(2021, 2), 10, 0.0),
        (month(2022, 3), 3, month(2021, 1), 10, 2.0),
    ]


def test_seasonal_adjustment_removes_january_spike_from_linear_trend(long_series):
    rows = long_series(
        "seasonal_adjustment", "indicator_id IN ('SEASONAL', 'TOO_SHORT')"
    )

    assert [row[3:] for row in rows] == [
        (
            approx(i + 1) if 6 <= i < 18 else None,
            approx(-1 if i % 12 else 11),
            approx(i + 1),
        )
        for i in range(24)
    ]


def test_lead_lag_correlations_detect_lead_and_are_null_for_constant_series(
    long_series,
):
    rows = long_series(
        "lead_lag_screen", "indicator_id = 'FLAT' OR correlation > 0.999"
    )

    assert rows == [
        *(("FLAT", lead, 28 - lead, None) for lead in range(5)),
        ("JOBLESS_RATE", 0, 28, approx(1)),
        ("LEAD", 2, 28, approx(1)),
    ]


def test_indicator_change_is_correlated_with_next_month_return(long_series):
    assert long_series(
        "indicator_asset_correlation", "indicator_id IN ('FLAT', 'LEAD', 'SEASONAL')"
    ) == [
        ("FLAT", "STOCKS", 37, None),
        ("LEAD", "STOCKS", 39, approx(1)),
    ]


def test_data_dictionary_reports_types_descriptions_and_null_counts(scored):
    rows = scored("data_dictionary")
    entries = {(row[0], row[2]): (row[1], *row[3:5], *row[7:]) for row in rows}

    assert (
        len(rows) == len({(row[0], row[6]) for row in rows if row[5] and row[6]}) == 39
    )
    assert entries["clean_observations", "source"] == (
        "bronze",
        5,
        "string",
        None,
        42,
        42,
    )
    assert entries["monthly_signals", "yoy_change_pct"] == (
        "silver",
        6,
        "double",
        None,
        42,
        36,
    )
    assert entries["monthly_scorecard", "indicator_count"] == (
        "gold",
        2,
        "bigint",
        None,
        15,
        0,
    )
    assert entries["monthly_decisions", "regime"] == (
        "decisions",
        2,
        "string",
        "accepted_values,not_null",
        15,
        0,
    )
