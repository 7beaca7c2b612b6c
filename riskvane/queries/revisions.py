"""Queries for corrections and restatements of published observations."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from riskvane.operators import revisions
from riskvane.plans.revisions import (
    RevisedObservations,
    RevisedSignals,
    split_by_arrival,
    store_compact_observations,
    store_observation_versions,
)
from riskvane.queries.dataset import AS_OF, Dataset
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage.store import Store

YEARLY_BATCH_CUTOFFS = (
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
)


def merge_revisions(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = YEARLY_BATCH_CUTOFFS,
    store: Store | None = None,
) -> DataFrame:
    """Merge the revision feed in batches split by arrival time and return the stored observations."""
    dataset = Dataset(spark, data_dir)
    table = RevisedObservations(dataset.open(store))
    table.initialize(dataset.table("observations"))
    for batch in split_by_arrival(dataset.table("revisions"), cuts):
        table.apply(batch)
    return table.read()


def incremental_signals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    store: Store | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the stored signals after applying two revision batches: those received before `as_of`, then the rest."""
    dataset = Dataset(spark, data_dir)
    table = RevisedSignals(dataset.open(store), as_of, rules)
    table.initialize(dataset.table("observations"))
    for batch in split_by_arrival(
        dataset.table("revisions"), [datetime.combine(as_of, time(), UTC)]
    ):
        table.apply(batch)
    return table.read()


def observation_versions(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Store and return the version history of each observation, with validity intervals."""
    dataset = Dataset(spark, data_dir)
    return store_observation_versions(dataset.open(store), dataset.table("revisions"))


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency, direction and magnitude of revisions to each series' initial releases."""
    return revisions.revision_sizes(
        revisions.clean_revisions(Dataset(spark, data_dir).table("revisions"))
    )


def compact_observations(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Deduplicate observations to one current row per series and date, and store the result."""
    dataset = Dataset(spark, data_dir)
    return store_compact_observations(
        dataset.open(store), dataset.table("observations")
    )
