"""Incremental loads: apply the revision feed instead of running a full refresh."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskvane.functions.dates import month_start
from riskvane.operators import revisions
from riskvane.operators.clean import clean_observations, measurements
from riskvane.operators.revisions import OBSERVATION_KEY, RELEASE_ORDER
from riskvane.operators.signals import (
    compute_monthly_means_from_totals,
    monthly_signals,
    compute_partial_totals,
)
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage import relations
from riskvane.storage.keyed import KeyedTable
from riskvane.storage.scratch import held
from riskvane.storage.sizing import repartition_if_large
from riskvane.storage.store import Store


def split_by_arrival(feed: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split a feed by `received_at` into one batch before each of the ascending `cutoffs`, plus the remainder."""
    batches = []
    for cutoff in cutoffs:
        batches.append(feed.filter(F.col("received_at") < cutoff))
        feed = feed.filter(F.col("received_at") >= cutoff)
    return [*batches, feed]


def _with_null_revision_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "timestamp(NULL) AS released_at", "bigint(NULL) AS revision_id"
    )


def _get_latest_revisions(batch: DataFrame) -> DataFrame:
    return revisions.last_revisions(revisions.clean_revisions(batch))


def _filter_unapplied_revisions(
    latest_revisions: DataFrame, table: KeyedTable
) -> DataFrame:
    """Keep the revisions that are newer than those stored, reading only the matching keys from the table."""
    stored_revisions = table.read_for(
        latest_revisions.select(OBSERVATION_KEY), merged=False
    ).filter("revision_id IS NOT NULL")
    return revisions.filter_newer_than_stored(
        latest_revisions, stored_revisions, OBSERVATION_KEY, RELEASE_ORDER
    )


class RevisedObservations:
    """The cleaned observations with the revision feed merged in.

    Each revised observation records its latest revision, and withdrawals are kept as tombstones.
    Applying batches is therefore idempotent and order-independent.
    """

    def __init__(self, store: Store):
        self._table = store.keyed(relations.REVISED_OBSERVATIONS)

    def initialize(self, observations: DataFrame) -> None:
        """Create the table from the raw observations, unless it already exists."""
        self._table.initialize(
            _with_null_revision_columns(clean_observations(observations))
        )

    def apply(self, batch: DataFrame) -> None:
        """Upsert the latest revision of each observation in the batch, including withdrawals, in one commit."""
        self._table.upsert(
            revisions.to_observations(
                _filter_unapplied_revisions(_get_latest_revisions(batch), self._table)
            )
        )

    def read(self) -> DataFrame:
        """Return the current observations, excluding tombstones."""
        return self._table.read().filter("value IS NOT NULL").drop(*RELEASE_ORDER)


class RevisedSignals:
    """Monthly signals updated incrementally from the revision feed, always matching a full rebuild.

    A second table stores the count and sum for each observation key. The raw rows are scanned once,
    after which even high-frequency series have only one row per date.
    """

    def __init__(self, store: Store, as_of: date, rules: Rules = DEFAULT_RULES):
        self._figures = store.keyed(relations.FIGURE_TOTALS)
        self._signals = store.keyed(relations.REVISED_SIGNALS)
        self._as_of = as_of
        self._rules = rules

    def initialize(self, observations: DataFrame) -> None:
        """Create both tables from the raw observations, unless they already exist."""
        totals = compute_partial_totals(
            repartition_if_large(clean_observations(observations), *OBSERVATION_KEY),
            *OBSERVATION_KEY
        )
        self._figures.initialize(_with_null_revision_columns(totals), by_key=True)
        self._signals.initialize(self._signals_of(self._figures.read()), by_key=True)

    def apply(self, batch: DataFrame) -> None:
        """Merge the batch, then recompute signals only for the series it contains.

        The affected series come from the batch rather than the rows the merge changed, so a replay
        repairs the signals after a failure between the two commits.
        """
        with held(_get_latest_revisions(batch)) as latest_revisions:
            self._figures.upsert(
                revisions.to_partial_totals(
                    _filter_unapplied_revisions(latest_revisions, self._figures)
                )
            )
            affected_series = latest_revisions.select("indicator_id").distinct()
            signals = self._signals_of(self._figures.read_for(affected_series))
            self._signals.upsert(
                signals, clear=affected_series, listed=True, by_key=True
            )

    def read(self) -> DataFrame:
        """Return the current signals."""
        return self._signals.read()

    def _signals_of(self, totals: DataFrame) -> DataFrame:
        """Compute the signals, partitioned by series, with a single shuffle of the totals."""
        totals_by_series = totals.withColumn(
            "observation_date", month_start("observation_date")
        ).repartition("indicator_id")
        means = compute_monthly_means_from_totals(
            repartition_if_large(totals_by_series, "indicator_id")
        )
        return monthly_signals(means, self._as_of, self._rules)


def store_observation_versions(store: Store, feed: DataFrame) -> DataFrame:
    """Rebuild the version history table for all observations in the feed."""
    versions = revisions.observation_versions(revisions.clean_revisions(feed))
    return store.replace(relations.OBSERVATION_VERSIONS, versions)


def store_compact_observations(store: Store, observations: DataFrame) -> DataFrame:
    """Rebuild the compacted table, which holds one current row per series and date."""
    compacted = revisions.compact_observations(measurements(observations))
    return store.replace(relations.COMPACT_OBSERVATIONS, compacted)
