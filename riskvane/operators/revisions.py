"""Process the revision feed, build observation version history and deduplicate observations.

An observation is keyed by series and date. Its revisions are ordered by release time, then by ID.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskvane.functions.expressions import (
    SUM_PARTS,
    exact_sum_terms,
    is_finite,
    normalize_key,
    pct_change,
)
from riskvane.rules import REVISION_SOURCE
from riskvane.storage.scratch import materialize

OBSERVATION_KEY = ["indicator_id", "observation_date"]
RELEASE_ORDER = ["released_at", "revision_id"]
RELEASES_PER_RANGE = 200_000
_RELEASE_RANGE_KEY = [*OBSERVATION_KEY, "release_range"]


def clean_revisions(revisions: DataFrame) -> DataFrame:
    """Drop revisions with null keys, normalize IDs and set non-finite values to null.

    A null value represents a withdrawal.
    """
    return revisions.filter(
        "indicator_id IS NOT NULL AND observation_date IS NOT NULL"
    ).withColumns(
        {
            "indicator_id": F.expr(normalize_key("indicator_id")),
            "value": F.expr(f"if({is_finite('value')}, value, NULL)"),
        }
    )


def last_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each observation in a cleaned batch or streaming feed."""
    latest = F.max(F.struct(*RELEASE_ORDER, "value", "received_at"))
    return (
        revisions.groupBy(OBSERVATION_KEY)
        .agg(latest.alias("last"))
        .select(*OBSERVATION_KEY, "last.*")
    )


def filter_newer_than_stored(
    updates: DataFrame, stored: DataFrame, key: list[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep updates that have a new key or are newer, by `order_cols`, than the stored rows for their key.

    This makes a merge independent of batch boundaries and arrival order.
    """
    latest_applied = (
        stored.filter(F.isnotnull(order_cols[-1]))
        .groupBy(key)
        .agg(F.max(F.struct(*order_cols)).alias("applied"))
    )
    is_newer = F.isnull("applied") | (F.struct(*order_cols) > F.col("applied"))
    return updates.join(latest_applied, key, "left").filter(is_newer).drop("applied")


def to_observations(latest_revisions: DataFrame) -> DataFrame:
    """Convert the output of `last_revisions` to observations with `loaded_at` and `source` columns."""
    return latest_revisions.withColumnRenamed("received_at", "loaded_at").withColumn(
        "source", F.lit(REVISION_SOURCE)
    )


def to_partial_totals(latest_revisions: DataFrame) -> DataFrame:
    """Convert the output of `last_revisions` to partial totals with a count of 1, or 0 if withdrawn."""
    sum_parts = {
        name: F.expr(term) for name, term in zip(SUM_PARTS, exact_sum_terms("value"))
    }
    return latest_revisions.withColumns(
        {"observation_count": F.isnotnull("value").cast("long"), **sum_parts}
    )


def current_values(latest_revisions: DataFrame) -> DataFrame:
    """Return each series' latest non-withdrawn observation from the output of `last_revisions`."""
    latest_observation = F.max(
        F.struct("observation_date", "value", "revision_id", "released_at")
    )
    return (
        latest_revisions.filter("value IS NOT NULL")
        .groupBy("indicator_id")
        .agg(latest_observation.alias("newest"))
        .select("indicator_id", "newest.*")
    )


def assign_release_ranges(revisions: DataFrame) -> DataFrame:
    """Split skewed observation keys into consecutive `release_range`s, so no task sorts an entire hot key.

    Range boundaries are sampled by revision ID hash, at about one per `RELEASES_PER_RANGE` releases.
    If no key exceeds that size, the column is omitted and each key is sorted in a single partition.
    """
    skewed_keys = (
        revisions.groupBy(OBSERVATION_KEY)
        .count()
        .filter(F.col("count") > RELEASES_PER_RANGE)
    )
    if skewed_keys.isEmpty():
        return revisions
    sort_key = F.struct(*RELEASE_ORDER)
    sampled = revisions.filter(
        F.xxhash64("revision_id") % RELEASES_PER_RANGE == 0
    ).join(skewed_keys, OBSERVATION_KEY, "left_semi")
    bounds = materialize(
        sampled.groupBy(OBSERVATION_KEY).agg(
            F.sort_array(F.collect_set(sort_key)).alias("bounds")
        )
    )
    binary_search = F.aggregate(
        F.lit([2**power for power in range(23, -1, -1)]),
        F.lit(0),
        lambda index, step: F.when(
            F.get("bounds", index + step - 1) <= sort_key, index + step
        ).otherwise(index),
    )
    return (
        revisions.join(bounds, OBSERVATION_KEY, "left")
        .withColumn("release_range", binary_search)
        .drop("bounds")
    )


def _within_range_window(df: DataFrame):
    return Window.partitionBy(
        _RELEASE_RANGE_KEY if "release_range" in df.columns else OBSERVATION_KEY
    ).orderBy(RELEASE_ORDER)


def _cross_range_window():
    return Window.partitionBy(OBSERVATION_KEY).orderBy("release_range")


def _join_range_summaries(df: DataFrame, **summaries: Column) -> DataFrame:
    """Join cross-range aggregates onto each row, or add null columns if there are no release ranges."""
    if "release_range" not in df.columns:
        return df.withColumns(dict.fromkeys(summaries, F.lit(None)))
    range_summaries = df.groupBy(_RELEASE_RANGE_KEY).agg(
        *(summary.alias(name) for name, summary in summaries.items())
    )
    return df.join(range_summaries, _RELEASE_RANGE_KEY)


def _with_previous_revision(revisions: DataFrame) -> DataFrame:
    """Add a `previous` column holding the preceding revision of the same observation."""
    release = F.struct(*RELEASE_ORDER, "value")
    with_previous_range = _join_range_summaries(
        revisions, previous=F.lag(F.max(release)).over(_cross_range_window())
    )
    return with_previous_range.withColumn(
        "previous",
        F.coalesce(F.lag(release).over(_within_range_window(revisions)), "previous"),
    )


def observation_versions(revisions: DataFrame) -> DataFrame:
    """Build each observation's SCD Type 2 history, with version numbers and validity intervals."""
    releases = assign_release_ranges(
        revisions.select(*OBSERVATION_KEY, *RELEASE_ORDER, "value")
    ).distinct()
    changes = _with_previous_revision(releases).filter(
        "previous IS NULL OR value IS DISTINCT FROM previous.value"
    )
    version_offset = F.sum(F.count("*")).over(_cross_range_window()) - F.count("*")
    next_range_start = F.lead(F.min("released_at")).over(_cross_range_window())
    release_window = _within_range_window(changes)
    return _join_range_summaries(
        changes, earlier=version_offset, next_change=next_range_start
    ).select(
        *OBSERVATION_KEY,
        (F.coalesce("earlier", F.lit(0)) + F.row_number().over(release_window))
        .cast("int")
        .alias("version"),
        "revision_id",
        "value",
        F.col("released_at").alias("valid_from"),
        F.coalesce(F.lead("released_at").over(release_window), "next_change").alias(
            "valid_to"
        ),
    )


def find_large_corrections(
    releases: DataFrame, threshold_pct: float = 10.0
) -> DataFrame:
    """Find releases that change an observation's previous value by more than `threshold_pct` percent.

    Expects deduplicated releases with non-null values.
    """
    return (
        _with_previous_revision(assign_release_ranges(releases))
        .selectExpr(
            "revision_id",
            "previous.revision_id AS previous_revision_id",
            *OBSERVATION_KEY,
            "previous.value AS old_value",
            "value AS new_value",
            f"{pct_change('value', 'previous.value')} AS change_pct",
        )
        .filter(F.abs("change_pct") > threshold_pct)
    )


def revision_sizes(revisions: DataFrame) -> DataFrame:
    """Summarize the count, direction and magnitude of changes from first to latest release, per series."""
    release = F.struct(*RELEASE_ORDER, "value")
    correction = F.col("correction")
    return (
        revisions.filter("value IS NOT NULL")
        .groupBy(OBSERVATION_KEY)
        .agg((F.max(release)["value"] - F.min(release)["value"]).alias("correction"))
        .groupBy("indicator_id")
        .agg(
            F.count("*").alias("figure_count"),
            F.count_if(correction > 0).alias("revised_up"),
            F.count_if(correction < 0).alias("revised_down"),
            F.avg(F.abs(correction)).alias("mean_abs_correction"),
            F.max(F.abs(correction)).alias("max_abs_correction"),
        )
    )


def compact_observations(measurements: DataFrame) -> DataFrame:
    """Deduplicate by observation key, preferring the latest load, then highest value, then first source by name."""
    precedence = F.struct(
        F.isnull("loaded_at"),
        -F.unix_micros("loaded_at"),
        -F.col("value"),
        F.isnull("source"),
        "source",
    )
    preferred_record = F.min_by(F.struct("value", "loaded_at", "source"), precedence)
    return (
        measurements.groupBy(OBSERVATION_KEY)
        .agg(preferred_record.alias("winner"), F.count("*").alias("row_count"))
        .select(*OBSERVATION_KEY, "winner.*", "row_count")
    )
