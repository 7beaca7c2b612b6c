"""Fetch the active series and reload the raw observations."""

import logging
import math
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskvane.operators.extract import (
    get_active_series,
    extract_series,
    to_raw_observations,
)
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.sources.provider import (
    TRANSIENT_STATUSES,
    Provider,
    RetryPolicy,
    fetch_responses,
)
from riskvane.sources.replies import get_fetch_window
from riskvane.storage import relations
from riskvane.storage.relations import Relation
from riskvane.storage.scratch import materialize
from riskvane.storage.store import Store

log = logging.getLogger(__name__)


def land_responses(
    store: Store,
    provider: Provider,
    as_of: date,
    *,
    connections: int = 8,
    chunk_series: int = 5000,
    retry_failed: bool = False,
    retry: RetryPolicy = RetryPolicy(),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fetch every active series from the provider and store the raw responses, including failures.

    Responses are committed in chunks of about `chunk_series` series, which limits how much is refetched
    after a task failure or an interrupted job. A rerun for the same date skips series that have already
    landed. With `retry_failed`, series that have only had transient failures are fetched again.
    """
    start, end = get_fetch_window(as_of, rules)
    landing_table = store.keyed(relations.LANDED_REPLIES)
    window_columns = {"first_day": F.lit(start), "last_day": F.lit(end)}
    is_current_run = (F.col("first_day") == start) & (F.col("last_day") == end)

    completed = landing_table.read().filter(is_current_run)
    if retry_failed:
        completed = completed.filter(
            ~F.col("http_status").isin(*filter(None, TRANSIENT_STATUSES))
        )
    series_ids = (
        get_active_series(store.read(relations.CONFIG_INDICATORS))
        .select("fred_series_id")
        .dropna()
        .distinct()
    )
    pending = series_ids.join(completed, "fred_series_id", "left_anti")

    num_chunks = math.ceil(pending.count() / chunk_series)
    pending = pending.withColumn(
        "chunk", F.pmod(F.xxhash64("fred_series_id"), max(num_chunks, 1))
    )
    if num_chunks > 1:
        pending = materialize(pending.repartition("chunk"), "chunk")
    for chunk_id in range(num_chunks):
        chunk = pending.filter(F.col("chunk") == chunk_id)
        responses = fetch_responses(
            chunk, provider, start, end, connections=connections, retry=retry
        )
        landing_table.upsert(responses.withColumns(window_columns))
    return store.replace(
        relations.PROVIDER_RESPONSES, landing_table.read().filter(is_current_run)
    )


def audit_responses(
    store: Store, responses: DataFrame, as_of: date, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the same load audit as `run_full_refresh`, without modifying any observations."""
    extracted = extract_series(
        store.read(relations.CONFIG_INDICATORS), responses, as_of, rules
    )
    return store.replace(relations.LOAD_AUDIT, extracted)


def run_full_refresh(
    store: Store,
    responses: DataFrame,
    as_of: date,
    *,
    target: Relation = relations.OBSERVATIONS,
    run_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the raw table with the latest successful response for each active series, and return it.

    A series with no successful response is reported in the load audit and loses its history. If no
    series was fetched successfully, an existing table is left unchanged.
    """
    config = store.read(relations.CONFIG_INDICATORS)
    extracted = materialize(extract_series(config, responses, as_of, rules))
    audit = store.replace(relations.LOAD_AUDIT, extracted)
    active_count, fetched_count = audit.agg(
        F.count("*"), F.count_if(F.col("status") == "ok")
    ).first()
    if fetched_count < active_count:
        log.warning(
            "%d of %d active series were not fetched; see %s",
            active_count - fetched_count,
            active_count,
            store.name(relations.LOAD_AUDIT),
        )
    if not fetched_count and store.has(target):
        return store.read(target)
    return store.replace(target, to_raw_observations(extracted, run_at))
