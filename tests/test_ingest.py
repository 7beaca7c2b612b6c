"""Tests for ingesting provider responses into the raw table. The malformed responses are synthetic."""

from datetime import date

import pytest

from riskvane import schemas
from riskvane.plans.ingest import run_full_refresh
from riskvane.sources.replies import parse_responses
from riskvane.storage.relations import CONFIG_INDICATORS, LOAD_AUDIT, OBSERVATIONS
from tests.support import (
    config,
    make_df,
    listing,
    observations,
    make_response,
    make_response_body,
    collect_rows,
    stopped_before_write,
    utc,
)

AS_OF = date(2025, 7, 15)
RUN_AT = utc(2025, 7, 15, 6)
DAY = date(2024, 1, 1)
EXISTING_ROWS = [
    ("A", date(2020, 1, 1), 1.0, None, "MANUAL"),
    ("B", date(2020, 1, 1), 2.0, None, "MANUAL"),
]


@pytest.fixture
def refresh(spark, store):
    store.replace(OBSERVATIONS, observations(spark, EXISTING_ROWS))
    config_rows = (
        listing("A", provider_id="pa"),
        listing("B"),
        listing("C"),
        listing("OFF", active=False),
    )
    store.replace(CONFIG_INDICATORS, config(spark, *config_rows))

    def run_refresh(*responses):
        return collect_rows(
            run_full_refresh(
                store,
                make_df(spark, schemas.PROVIDER_RESPONSES, responses),
                AS_OF,
                run_at=RUN_AT,
            )
        )

    return run_refresh


def test_valid_response_requires_complete_json_object_with_observations_array(spark):
    valid_bodies = [
        '{"observations":[]}',
        ' {"observations":[1,null,"x",{"date":"2024-01-01"}],"more":{}}\n',
    ]
    invalid_bodies = [
        *[
            None,
            "",
            "null",
            "<html></html>",
            '{"error_code":400}',
            '[{"observations":[]}]',
            "{'observations':[]}",
        ],
        *[
            '{"observations":null}',
            '{"observations":{}}',
            '{"observations":"[]"}',
            '{"observations":[]',
        ],
        *[
            '{"observations":[{"date":"2024-01-01"},{"da',
            '{"observations":[]} and more',
            '{"observations":[]}{}',
        ],
        *[
            '{"observations":[]},"x":1',
            '{"error":1},"reply":{"observations":[]}',
            '{"observations":[]},{}',
        ],
        *[
            '{"observations":[]}]',
            '{"observations":[]},{"seal":"0"}]',
            '{"observations":[]},',
            '{"observations":[1]}]',
        ],
    ]
    responses = [
        make_response(response_id, "A", body)
        for response_id, body in enumerate(valid_bodies + invalid_bodies)
    ]
    responses += [
        make_response(90, "A", valid_bodies[0], status=500),
        make_response(91, "A", valid_bodies[0], status=None),
    ]
    parsed_df = parse_responses(make_df(spark, schemas.PROVIDER_RESPONSES, responses))

    assert collect_rows(
        parsed_df.filter("error IS NULL").selectExpr("response_id", "size(entries)")
    ) == [(0, 0), (1, 4)]


def test_loads_latest_valid_response_and_reports_failed_series(refresh, store, caplog):
    rows = refresh(
        make_response(1, "pa", make_response_body(("2024-01-01", "1"))),
        make_response(
            2,
            "pa",
            make_response_body(
                ("2024-01-01", "-2.5"), ("2024-02-01", "."), ("2019-01-01", "9")
            ),
        ),
        make_response(3, "pa", None, status=None),
        make_response(4, "B", "busy", status=429),
        make_response(5, "OFF", make_response_body(("2024-01-01", "1"))),
    )

    assert rows == [("A", DAY, -2.5, RUN_AT, "FRED_API")]
    assert collect_rows(store.read(LOAD_AUDIT)) == [
        ("A", "pa", "ok", 3, 2, 1, None),
        ("B", "B", "failed", 1, 0, 0, "HTTP status 429"),
        ("C", "C", "no_reply", 0, 0, 0, "no reply landed"),
    ]
    assert "2 of 3 active series were not fetched" in caplog.text


def test_table_is_unchanged_when_all_fetches_fail(refresh):
    assert (
        refresh(
            make_response(1, "pa", "down", status=500),
            make_response(2, "OFF", make_response_body()),
        )
        == EXISTING_ROWS
    )


def test_json_with_trailing_content_does_not_truncate_table(refresh):
    assert refresh(make_response(1, "B", '{"observations":[]},"x":1')) == EXISTING_ROWS


def test_parses_scientific_notation_and_keeps_only_finite_values(refresh):
    values = [
        "1e99",
        "1e100",
        "1e-100",
        "1.5E+003",
        "1e999",
        "9" * 400,
        "Infinity",
        "0x10",
        "1d",
    ]
    rows = refresh(
        make_response(
            1, "B", make_response_body(*(("2024-01-01", value) for value in values))
        )
    )

    assert [row[2] for row in rows] == [1e-100, 1500.0, 1e99, 1e100]


def test_single_valid_response_without_values_truncates_table(refresh):
    assert (
        refresh(make_response(1, "B", make_response_body(("2024-01-01", "NaN")))) == []
    )


def test_interrupted_refresh_preserves_table_and_rerun_succeeds(refresh, store):
    valid_response = make_response(1, "B", make_response_body(("2024-01-01", "3")))
    with stopped_before_write(2):
        refresh(valid_response)

    assert collect_rows(store.read(OBSERVATIONS)) == EXISTING_ROWS
    assert (
        refresh(valid_response)
        == refresh(valid_response)
        == [("B", DAY, 3.0, RUN_AT, "FRED_API")]
    )
