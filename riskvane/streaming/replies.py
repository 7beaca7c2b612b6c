"""Ingest provider responses as they arrive, upserting observations by series."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskvane.functions.dates import resolve_run_date
from riskvane.functions.expressions import normalize_key
from riskvane.operators.clean import clean_observations
from riskvane.operators.extract import get_active_series, get_latest_responses
from riskvane.operators.joins import salted_join
from riskvane.operators.revisions import filter_newer_than_stored
from riskvane.rules import DEFAULT_RULES, PROVIDER_SOURCE, Rules
from riskvane.sources.replies import drop_null_entries, parse_responses
from riskvane.storage import relations
from riskvane.storage.scratch import held
from riskvane.storage.store import Store
from riskvane.streaming import runner


def _normalize_active_series(config_df: DataFrame) -> DataFrame:
    return (
        get_active_series(config_df)
        .dropna()
        .withColumn("indicator_id", F.expr(normalize_key("indicator_id")))
        .distinct()
    )


def _match_active_series(responses_df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Return the normalized indicator ID and provider series ID of each active series in the responses."""
    series_ids_df = responses_df.select("fred_series_id").distinct()
    return _normalize_active_series(config_df).join(
        series_ids_df, "fred_series_id", "left_semi"
    )


def _get_latest_valid_responses(
    responses_df: DataFrame, series_df: DataFrame, as_of: date, rules: Rules
) -> DataFrame:
    """Return the ID and entries of the latest valid response for each series."""
    latest_df = get_latest_responses(responses_df.filter("error IS NULL"), as_of, rules)
    return (
        salted_join(series_df, latest_df, ["fred_series_id"])
        .groupBy("indicator_id")
        .agg(
            F.max("response_id").alias("response_id"),
            F.max_by("entries", "response_id").alias("entries"),
        )
    )


def start_ingest(
    responses_df: DataFrame,
    config_df: DataFrame,
    observations_df: DataFrame,
    store: Store,
    as_of: date | None = None,
    *,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Replace a series' rows whenever a newer valid response arrives, and record failed responses.

    The table is initialized from the cleaned `observations_df`. Unlike in a full refresh, a series whose
    requests fail keeps its history. If `as_of` is omitted, each batch loads data up to the current date.
    """
    target_table = store.keyed(relations.LIVE_OBSERVATIONS)
    failures_table = store.keyed(relations.FAILED_REPLIES)
    applied_table = store.keyed(relations.APPLIED_REPLIES)
    target_table.initialize(
        clean_observations(observations_df).withColumn(
            "response_id", F.lit(None).cast("long")
        )
    )

    def replace_series(updates_df: DataFrame) -> None:
        # A response with no valid entries produces one placeholder row, so it still replaces the series.
        entries = F.inline_outer(drop_null_entries(F.col("entries")))
        source = F.lit(PROVIDER_SOURCE).alias("source")
        target_table.upsert(
            updates_df.select("indicator_id", "response_id", source, entries),
            clear=updates_df,
            listed=True,
        )
        # Mark responses as applied last: if the job stops between the writes, the replay just rewrites the same rows.
        applied_table.upsert(updates_df.select("indicator_id", "response_id"))

    def process_batch(batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            failures_table.upsert(batch_df.filter("error IS NOT NULL"))
            with held(_match_active_series(batch_df, config_df)) as series_df:
                latest_df = _get_latest_valid_responses(
                    batch_df, series_df, resolve_run_date(as_of), rules
                )
                applied_df = applied_table.read_for(
                    series_df.select("indicator_id"), merged=False
                )
                with held(
                    filter_newer_than_stored(
                        latest_df, applied_df, ["indicator_id"], ["response_id"]
                    )
                ) as updates_df:
                    replace_series(updates_df)
        finally:
            batch_df.unpersist()

    return runner.start(
        parse_responses(responses_df), store, "ingest", process_batch, every
    )


def read_live_observations(store: Store) -> DataFrame:
    """Read the observations maintained by `start_ingest`, excluding placeholder rows."""
    return (
        store.read(relations.LIVE_OBSERVATIONS)
        .filter("observation_date IS NOT NULL")
        .drop("response_id")
    )
