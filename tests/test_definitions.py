"""Tests that each query matches its SQL definition on realistic, edge-case and empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskvane.queries.catalog import get_all_queries
from riskvane.queries.definitions import list_sql_queries, load_query_sql
from tests.support import assert_same_rows, run_sql

QUERIES = get_all_queries()

# The run timestamp column of each query, which the SQL definition cannot reproduce.
RUN_TIMESTAMP_COLUMNS = {
    "ingest_full_refresh": "loaded_at",
    "monthly_scorecard": "calculated_at",
    "monthly_decisions": "decision_timestamp",
    "five_year_decisions": "decision_timestamp",
    "initial_build": "decision_timestamp",
    "stream_decisions": "decision_timestamp",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries, run concurrently because planning dominates on small tables."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
        if case["tables"] != "sample_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_query_matches_sql_definition(results, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    actual = results[name, tables].result()
    if name in RUN_TIMESTAMP_COLUMNS:
        run_timestamps = actual[RUN_TIMESTAMP_COLUMNS[name]]
        assert len(run_timestamps.unique()) <= 1 and run_timestamps.null_count == 0
        actual = actual.drop_columns(RUN_TIMESTAMP_COLUMNS[name])

    assert_same_rows(actual, run_sql(data_dir, load_query_sql(name)))
    assert actual.num_rows > 0 or tables == "empty_dir"


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(list_sql_queries())))
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_without_sql_definition_runs_on_empty_tables(results, tables, name):
    expected_row_counts = {"downturn_probability": 42, "data_dictionary": 39}

    assert results[name, tables].result().num_rows == expected_row_counts.get(name, 0)
