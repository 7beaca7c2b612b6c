"""Call the data provider from the executors, one request per series."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame

from riskvane import schemas

# Takes a provider series ID and inclusive start and end dates; returns the HTTP status and body.
Provider = Callable[[str, date, date], tuple[int | None, str | None]]

# Retryable statuses. None means that no response was received.
TRANSIENT_STATUSES = (None, 429, 500, 502, 503, 504)
_SERIES_PER_OUTPUT_BATCH = 200


@dataclass(frozen=True)
class HttpProvider:
    """HTTP provider whose URL template has the placeholders `{series}`, `{start}`, `{end}` and `{api_key}`."""

    url: str
    api_key: str = field(default="", repr=False)
    timeout_seconds: float = 30.0

    def __call__(
        self, series: str, start: date, end: date
    ) -> tuple[int | None, str | None]:
        url = self.url.format(
            series=quote(series, safe=""),
            start=start,
            end=end,
            api_key=quote(self.api_key, safe=""),
        )
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as exc:
            return exc.code, exc.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per series and the initial exponential backoff delay, which doubles after each retry."""

    attempts: int = 3
    first_wait_seconds: float = 1.0


def _fetch_with_retries(
    provider: Provider, series: str, start: date, end: date, retry: RetryPolicy
) -> Iterator[tuple]:
    """Yield one row per attempt. Response IDs are request times in microseconds, so they increase with each attempt."""
    response_id = 0
    for attempt in range(retry.attempts):
        if attempt:
            time.sleep(retry.first_wait_seconds * 2 ** (attempt - 1))
        requested_at = datetime.now(UTC)
        response_id = max(time.time_ns() // 1000, response_id + 1)
        try:
            status, body = provider(series, start, end)
        except Exception as exc:
            # Record only the exception type: the message may include a URL containing the API key.
            status, body = None, type(exc).__name__
        yield response_id, series, requested_at, status, body
        if status not in TRANSIENT_STATUSES:
            return


def fetch_responses(
    series: DataFrame,
    provider: Provider,
    start: date,
    end: date,
    *,
    connections: int,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Request each distinct `fred_series_id` and return one row per attempt, including failures.

    At most `connections` requests run concurrently. Every evaluation of the returned DataFrame calls
    the provider again, so write it once and read from the stored table afterwards.
    """
    columns = schemas.column_names(schemas.PROVIDER_RESPONSES)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            series_ids = batch["fred_series_id"].tolist()
            for offset in range(0, len(series_ids), _SERIES_PER_OUTPUT_BATCH):
                chunk = series_ids[offset : offset + _SERIES_PER_OUTPUT_BATCH]
                rows = [
                    row
                    for series_id in chunk
                    for row in _fetch_with_retries(
                        provider, series_id, start, end, retry
                    )
                ]
                yield pd.DataFrame(rows, columns=columns)

    return (
        series.select("fred_series_id")
        .dropna()
        .distinct()
        .repartition(connections)
        .mapInPandas(fetch_partition, schemas.PROVIDER_RESPONSES)
    )
