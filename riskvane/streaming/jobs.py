"""Start streaming jobs by name, using the store's raw tables as static inputs."""

from datetime import date

from pyspark.sql.streaming import StreamingQuery

from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage.relations import CONFIG_INDICATORS, OBSERVATIONS
from riskvane.storage.store import Store
from riskvane.streaming.observations import (
    start_cleaning,
    start_decisions,
    start_monthly_means,
)
from riskvane.streaming.prices import start_price_bars
from riskvane.streaming.replies import start_ingest
from riskvane.streaming.revisions import (
    start_current_values,
    start_release_delays,
    start_revision_alerts,
)
from riskvane.streaming.runner import read_stream

# Maps each job name to its input table.
JOB_INPUTS = {
    "ingest": "provider_responses",
    "cleaning": "observations",
    "monthly_means": "observations",
    "decisions": "observations",
    "price_bars": "market_prices",
    "current_values": "revisions",
    "revision_alerts": "revisions",
    "release_delays": "revisions",
}

_STREAM_ONLY_JOBS = {
    "monthly_means": start_monthly_means,
    "price_bars": start_price_bars,
    "current_values": start_current_values,
    "revision_alerts": start_revision_alerts,
    "release_delays": start_release_delays,
}


def start_job(
    job_name: str,
    input_path: str,
    store: Store,
    as_of: date | None = None,
    *,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> list[StreamingQuery]:
    """Start or resume a job on the Parquet files in `input_path`, and return its active queries."""
    stream_df = read_stream(store.spark, JOB_INPUTS[job_name], input_path)
    if job_name == "cleaning":
        return start_cleaning(stream_df, store, every=every)
    if job_name == "decisions":
        return [
            start_decisions(
                stream_df,
                store.read(CONFIG_INDICATORS),
                store,
                as_of,
                every=every,
                rules=rules,
            )
        ]
    if job_name == "ingest":
        initial_df = (
            store.read(OBSERVATIONS)
            if store.has(OBSERVATIONS)
            else OBSERVATIONS.empty(store.spark)
        )
        return [
            start_ingest(
                stream_df,
                store.read(CONFIG_INDICATORS),
                initial_df,
                store,
                as_of,
                every=every,
                rules=rules,
            )
        ]
    return [_STREAM_ONLY_JOBS[job_name](stream_df, store, every=every)]
