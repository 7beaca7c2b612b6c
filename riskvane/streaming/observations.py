"""Streaming jobs that build bronze tables, monthly means and decisions from raw observations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskvane.functions.dates import resolve_run_date, resolve_run_timestamp
from riskvane.operators.clean import (
    clean_observations,
    measurements,
    get_rejected_observations,
)
from riskvane.operators.scoring import (
    monthly_scorecard,
    compute_score_subtotals,
    compute_weighted_scores,
)
from riskvane.operators.signals import (
    compute_monthly_means,
    monthly_signals,
    retention_predicate,
)
from riskvane.plans.layers import publish_decisions, replace_scorecard
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage import relations
from riskvane.storage.store import Store
from riskvane.streaming import runner

# Number of hash buckets used to pre-aggregate the monthly scorecard. Must not change for an existing store.
_NUM_SCORE_GROUPS = 1024


def start_cleaning(
    observations: DataFrame, store: Store, *, every: str | None = None
) -> list[StreamingQuery]:
    """Append valid observations to the bronze table and invalid ones, with a reason, to the rejected table.

    Each table has its own query using Spark's file sink, which commits every batch exactly once.
    """
    outputs = {
        relations.STREAMED_OBSERVATIONS: clean_observations(observations),
        relations.REJECTED_OBSERVATIONS: get_rejected_observations(observations),
    }
    return [
        runner.build_stream_writer(df, store, relation.name, every)
        .format("parquet")
        .start(store.path(relation))
        for relation, df in outputs.items()
    ]


def start_monthly_means(
    observations: DataFrame, store: Store, *, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly means for each series. The streaming state holds one exact sum per series and month."""
    table = store.keyed(relations.LIVE_MONTHLY_MEANS)
    return runner.start(
        compute_monthly_means(measurements(observations)),
        store,
        "monthly_means",
        table.upsert,
        every,
    )


def start_decisions(
    observations: DataFrame,
    config_df: DataFrame,
    store: Store,
    as_of: date | None = None,
    *,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Incrementally update the scorecard and decisions to match a full build over all observations so far.

    Each batch rescores only the affected series and re-aggregates only their score groups.
    If `as_of` is omitted, each batch uses the current date. For the lifetime of the job's checkpoint,
    the run date must not move backward and the config and rules must not change.
    """
    means_table = store.keyed(relations.LIVE_SCORING_MEANS)
    scores_table = store.keyed(relations.LIVE_SCORES)
    subtotals_table = store.keyed(relations.LIVE_SUBTOTALS)
    score_group = F.pmod(F.xxhash64("indicator_id"), _NUM_SCORE_GROUPS).cast("int")

    def process_batch(batch_df: DataFrame) -> None:
        run_date = resolve_run_date(as_of)
        run_at = resolve_run_timestamp()
        history_df = means_table.read_for(
            means_table.upsert(batch_df).select("indicator_id")
        )
        rescored_df = compute_weighted_scores(
            monthly_signals(history_df, run_date, rules), config_df, rules
        )
        groups_df = scores_table.upsert(
            rescored_df.withColumn("score_group", score_group)
        ).select("score_group")
        subtotals_table.upsert(
            compute_score_subtotals(
                scores_table.read_for(groups_df), "score_group", rules
            )
        )
        recent_df = subtotals_table.read().filter(retention_predicate(run_date, rules))
        replace_scorecard(
            store, monthly_scorecard(recent_df, run_at, rules), run_date, rules
        )
        publish_decisions(store, run_date, run_at=run_at, rules=rules)

    return runner.start(
        compute_monthly_means(measurements(observations)),
        store,
        "decisions",
        process_batch,
        every,
    )
