"""Tests for provider requests, using a fake URL, API key and responses."""

import io
from datetime import date
from unittest import mock
from urllib.error import HTTPError

import pytest

from riskvane.plans.ingest import run_full_refresh, land_responses
from riskvane.sources import provider
from riskvane.sources.provider import HttpProvider, RetryPolicy, fetch_responses
from riskvane.storage.relations import CONFIG_INDICATORS
from tests.support import config, listing, collect_rows, stopped_before_write

START, END = date(2020, 7, 16), date(2025, 7, 15)
HTTP_PROVIDER = HttpProvider(
    "https://provider.invalid/{series}?from={start}&to={end}&key={api_key}", "not a key"
)


def test_fetches_each_active_series_once_and_isolates_failures(spark, store):
    requested_ids = set()

    def flaky_provider(series_id, start, end):
        is_first_call = series_id not in requested_ids
        requested_ids.add(series_id)
        if series_id == "CRASHES":
            raise ConnectionError("https://provider.invalid/?key=not-a-key")
        if series_id == "UNKNOWN":
            return 404, "no such series"
        if series_id == "BUSY" and is_first_call:
            return 429, "slow down"
        return (
            200,
            f'{{"observations":[{{"date":"{start}","value":"1"}},{{"date":"{end}","value":"2"}}]}}',
        )

    config_rows = [
        listing(name) for name in ("FINE", "BUSY", "CRASHES", "UNKNOWN", None)
    ]
    config_rows += [listing("ALIAS", provider_id="FINE"), listing("OFF", active=False)]
    store.replace(CONFIG_INDICATORS, config(spark, *config_rows))
    responses_df = land_responses(
        store,
        flaky_provider,
        END,
        connections=2,
        retry=RetryPolicy(first_wait_seconds=0),
    )

    calls = collect_rows(responses_df, "fred_series_id", "response_id", "http_status")
    assert [(series_id, status) for series_id, _, status in calls] == [
        ("BUSY", 429),
        ("BUSY", 200),
        *[("CRASHES", None)] * 3,
        ("FINE", 200),
        ("UNKNOWN", 404),
    ]
    assert len({response_id for _, response_id, _ in calls}) == len(calls)
    assert responses_df.filter("body LIKE '%not-a-key%'").isEmpty()
    assert collect_rows(
        run_full_refresh(store, responses_df, END), "indicator_id", "observation_date"
    ) == [(name, day) for name in ("ALIAS", "BUSY", "FINE") for day in (START, END)]


def test_interrupted_fetch_resumes_without_refetching_landed_series(
    spark, store, tmp_path
):
    def recording_provider(series_id, start, end):
        with open(tmp_path / "calls", "a") as call_log:
            call_log.write(f"{series_id}\n")
        return (503, "") if series_id == "A" else (200, "{}")

    def fetch(as_of=END, **options):
        (tmp_path / "calls").write_text("")
        responses_df = land_responses(
            store,
            recording_provider,
            as_of,
            connections=2,
            retry=RetryPolicy(attempts=1),
            **options,
        )
        assert collect_rows(responses_df, "fred_series_id") == [
            (series_id,) for series_id in series_ids
        ]

    def read_requested_ids():
        return sorted((tmp_path / "calls").read_text().split())

    series_ids = list("ABCDEFGHIJKL")
    store.replace(CONFIG_INDICATORS, config(spark, *map(listing, series_ids)))
    with stopped_before_write(3):
        fetch(chunk_series=4)
    first_run_ids = read_requested_ids()

    fetch()
    assert (
        first_run_ids
        and read_requested_ids()
        and sorted(first_run_ids + read_requested_ids()) == series_ids
    )
    fetch(retry_failed=True)
    assert read_requested_ids() == ["A"]
    fetch(date(2025, 8, 15))
    assert read_requested_ids() == series_ids


def test_requests_use_one_partition_per_connection(spark):
    series_df = spark.range(40).selectExpr("string(id) AS fred_series_id")
    responses_df = fetch_responses(
        series_df, lambda *args: (200, "{}"), START, END, connections=4
    )

    assert collect_rows(responses_df.selectExpr("spark_partition_id()").distinct()) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_request_url_encodes_series_dates_and_api_key():
    with mock.patch.object(provider, "urlopen") as mock_urlopen:
        mock_urlopen.return_value.__enter__.return_value = mock.Mock(
            status=200, read=lambda: b"{}"
        )
        assert HTTP_PROVIDER("A/B&C", START, END) == (200, "{}")

    url = "https://provider.invalid/A%2FB%26C?from=2020-07-16&to=2025-07-15&key=not%20a%20key"
    mock_urlopen.assert_called_once_with(url, timeout=30)
    assert "not a key" not in repr(HTTP_PROVIDER)


@pytest.mark.parametrize(
    ("failure", "outcome"),
    [
        (HTTPError("", 503, "", {}, io.BytesIO(b"closed")), (503, "closed")),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_failures_are_returned_as_responses(failure, outcome):
    with mock.patch.object(provider, "urlopen", side_effect=failure):
        assert HTTP_PROVIDER("A", START, END) == outcome
