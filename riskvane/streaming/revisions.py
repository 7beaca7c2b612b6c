"""Streaming jobs that derive current values, correction alerts and delivery metrics from the revision feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskvane.functions.dates import utc_date
from riskvane.operators.revisions import (
    OBSERVATION_KEY,
    clean_revisions,
    current_values,
    find_large_corrections,
    last_revisions,
)
from riskvane.storage import relations
from riskvane.storage.store import Store
from riskvane.streaming import runner


def start_current_values(
    feed: DataFrame, store: Store, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest non-withdrawn observation for each series.

    The latest revision of every observation is also stored, so a series can fall back to its
    previous observation when the latest one is withdrawn.
    """
    revisions_table = store.keyed(relations.LAST_REVISIONS)
    values_table = store.keyed(relations.CURRENT_VALUES)

    def process_batch(batch_df: DataFrame) -> None:
        affected_series_df = (
            revisions_table.upsert(batch_df).select("indicator_id").distinct()
        )
        values_table.upsert(
            current_values(revisions_table.read_for(affected_series_df)),
            clear=affected_series_df,
        )

    return runner.start(
        last_revisions(clean_revisions(feed)),
        store,
        "current_values",
        process_batch,
        every,
    )


def start_revision_alerts(
    feed: DataFrame, store: Store, *, limit_pct: float = 10.0, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert for each release that revises an observation by more than `limit_pct`.

    An observation's alerts are recomputed on every new release, because a late-arriving release
    can add, change or retract an alert.
    """
    releases_table = store.keyed(relations.RELEASES)
    alerts_table = store.keyed(relations.REVISION_ALERTS)

    def process_batch(batch_df: DataFrame) -> None:
        affected_df = releases_table.read_for(
            releases_table.upsert(batch_df.distinct()).select(OBSERVATION_KEY)
        )
        alerts_table.upsert(
            find_large_corrections(affected_df, limit_pct), clear=affected_df
        )

    non_null_df = clean_revisions(feed).filter("value IS NOT NULL")
    return runner.start(non_null_df, store, "revision_alerts", process_batch, every)


def start_release_delays(
    feed: DataFrame,
    store: Store,
    *,
    late_after_seconds: float = 3600,
    every: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of deliveries, distinct revisions and late arrivals.

    Structured Streaming does not support distinct aggregations, so stateful deduplication selects
    the first delivery of each revision, and these rows are unioned with all deliveries for counting.
    """
    deliveries_df = feed.select(
        "revision_id",
        utc_date("released_at").alias("release_day"),
        ((F.unix_micros("received_at") - F.unix_micros("released_at")) / 1e6).alias(
            "delay"
        ),
        F.lit(False).alias("is_revision"),
    )
    distinct_revisions_df = deliveries_df.dropDuplicates(["revision_id"]).withColumn(
        "is_revision", F.lit(True)
    )
    is_revision = F.col("is_revision")
    daily_metrics_df = (
        deliveries_df.unionByName(distinct_revisions_df)
        .groupBy("release_day")
        .agg(
            F.count_if(~is_revision).alias("delivery_count"),
            F.count_if(is_revision).alias("revision_count"),
            F.count_if(is_revision & (F.col("delay") > late_after_seconds)).alias(
                "late_count"
            ),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    return runner.start(
        daily_metrics_df,
        store,
        "release_delays",
        store.keyed(relations.RELEASE_DELAYS).upsert,
        every,
    )
