"""Profile the observed series: coverage, freshness, gaps, source conflicts and audit samples."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskvane.functions.dates import (
    month_number,
    month_start,
    explode_periods,
    utc_date,
)
from riskvane.functions.expressions import normalize_key
from riskvane.functions.statistics import cumulative_share, lower_quantile
from riskvane.operators.checks import union_by_relation
from riskvane.operators.signals import series_window

# Space, tab, line feed, carriage return and no-break space.
_WHITESPACE_CHARS = " \t\n\r\xa0"


def compute_config_coverage(cleaned: DataFrame, config: DataFrame) -> DataFrame:
    """Reconcile observed and configured indicator IDs and assign each a coverage status."""
    count_cols = ["observation_count", "config_rows", "active_rows"]
    observed = cleaned.selectExpr("indicator_id", "1", "0", "0")
    configured = config.selectExpr("indicator_id", "0", "1", "if(is_active, 1, 0)")
    status = (
        F.when(F.col("config_rows") == 0, "unlisted")
        .when(F.col("active_rows") == 0, "inactive")
        .when(F.col("observation_count") == 0, "no_data")
        .when(F.col("active_rows") > 1, "overweighted")
        .otherwise("ok")
    )
    return (
        observed.union(configured)
        .toDF("indicator_id", *count_cols)
        .filter("indicator_id IS NOT NULL")
        .groupBy("indicator_id")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn("status", status)
    )


def misspelt_ids(
    cleaned: DataFrame, config: DataFrame, members: DataFrame
) -> DataFrame:
    """Find IDs that differ from an observed series ID only by case or padding, with their row counts.

    These rows silently fail to match in joins: cleaning trims only plain spaces, and the indicator
    config and watchlists are not cleaned at all.
    """
    tables = {
        "clean_observations": cleaned,
        "config_indicators": config,
        "watchlist_members": members,
    }
    ids = union_by_relation(
        {name: df.selectExpr("indicator_id AS found_id") for name, df in tables.items()}
    )
    is_normalized = F.col("found_id") == F.col("intended_id")
    is_observed = F.max(is_normalized & (F.col("relation") == "clean_observations"))
    return (
        ids.groupBy("relation", "found_id")
        .agg(F.count("*").alias("row_count"))
        .withColumn("unpadded", F.btrim("found_id", F.lit(_WHITESPACE_CHARS)))
        .withColumn("intended_id", F.expr(normalize_key("unpadded")))
        .withColumn("observed", is_observed.over(Window.partitionBy("intended_id")))
        .filter(F.col("observed") & ~is_normalized)
        .select("relation", "found_id", "intended_id", "row_count")
    )


def series_freshness(
    measurements: DataFrame, as_of: date, missed_releases: int = 3
) -> DataFrame:
    """Compute each series' date range and median gap between observations.

    A series is `stale` if its latest observation is older than `missed_releases` times that gap.
    """
    date_window = Window.partitionBy("indicator_id").orderBy("observation_date")
    gaps = (
        measurements.select("indicator_id", "observation_date")
        .distinct()
        .withColumn(
            "gap",
            F.datediff("observation_date", F.lag("observation_date").over(date_window)),
        )
        .groupBy("indicator_id", "gap")
        .agg(
            F.min("observation_date").alias("first_date"),
            F.max("observation_date").alias("last_date"),
            F.count("gap").alias("count"),
        )
    )
    return (
        gaps.withColumn(
            "share", cumulative_share("count", "gap", within="indicator_id")
        )
        .groupBy("indicator_id")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            (F.sum("count") + 1).alias("date_count"),
            lower_quantile("gap", "share", 0.5).alias("usual_gap_days"),
        )
        .withColumn("age_days", F.datediff(F.lit(as_of), "last_date"))
        .withColumn(
            "stale", F.col("age_days") > missed_releases * F.col("usual_gap_days")
        )
    )


def publication_lags(measurements: DataFrame) -> DataFrame:
    """Compute each series' lag in days from the start of a month to the first load of its data.

    The median, 90th percentile and maximum lag indicate how long to wait before a month's
    decision is reliable. Rows without a load timestamp are ignored.
    """
    lag_days = F.datediff(utc_date(F.min("loaded_at")), "month")
    return (
        measurements.filter("loaded_at IS NOT NULL")
        .withColumn("month", month_start("observation_date"))
        .groupBy("indicator_id", "month")
        .agg(lag_days.alias("lag"))
        .repartition("indicator_id")
        .groupBy("indicator_id", "lag")
        .count()
        .withColumn("share", cumulative_share("count", "lag", within="indicator_id"))
        .groupBy("indicator_id")
        .agg(
            F.sum("count").alias("month_count"),
            lower_quantile("lag", "share", 0.5).alias("usual_lag_days"),
            lower_quantile("lag", "share", 0.9).alias("slow_lag_days"),
            F.max("lag").alias("worst_lag_days"),
        )
    )


def series_gaps(monthly_means: DataFrame) -> DataFrame:
    """Find each range of missing calendar months between two observed months of a series."""
    return (
        monthly_means.withColumn("previous", F.lag("month").over(series_window()))
        .select(
            "indicator_id",
            F.add_months("previous", 1).alias("gap_start"),
            F.add_months("month", -1).alias("gap_end"),
            (month_number("month") - month_number("previous") - 1).alias(
                "missing_months"
            ),
        )
        .filter("missing_months > 0")
    )


def source_disagreement(measurements: DataFrame) -> DataFrame:
    """Find observations where sources disagree, and report the sources of the lowest and highest values.

    Uses the most recently loaded value from each source, breaking ties by the highest value.
    """
    latest_per_source = (
        measurements.filter("source IS NOT NULL")
        .groupBy("indicator_id", "observation_date", "source")
        .agg(F.max(F.struct("loaded_at", "value"))["value"].alias("value"))
    )
    return (
        latest_per_source.groupBy("indicator_id", "observation_date")
        .agg(
            F.count("*").alias("source_count"),
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
            F.min(F.struct("value", "source"))["source"].alias("low_source"),
            F.min(F.struct(-F.col("value"), "source"))["source"].alias("high_source"),
        )
        .filter("low_value < high_value")
    )


def estimate_series_counts(cleaned: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Compute row counts and approximate distinct series counts per source, by month, year and overall.

    HyperLogLog sketches are built once per month and merged for the longer periods.
    With the default sketch size, the standard error of an estimate is about 1.2%.
    """
    monthly_sketches = (
        cleaned.filter("indicator_id IS NOT NULL AND source IS NOT NULL")
        .groupBy("source", month_start("observation_date").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            # Hash the ID first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("indicator_id"), sketch_bits).alias("sketch"),
        )
    )
    return (
        monthly_sketches.select("*", explode_periods("month", "month", "year", "all"))
        .groupBy("source", "grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("series_estimate"),
        )
    )


def audit_sample(
    measurements: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a deterministic stratified sample of up to `sample_size` distinct observations per source and year.

    Observations are ranked by a hash of their content. Each task emits only its top `sample_size`
    rows per stratum, so a skewed source is never sorted in a single partition.
    """
    stratum_cols = ["source", "year"]
    observation_cols = ["indicator_id", "observation_date", "value"]
    observations = (
        measurements.filter("source IS NOT NULL")
        .select("source", F.year("observation_date").alias("year"), *observation_cols)
        .distinct()
    )
    sample_window = Window.partitionBy(stratum_cols).orderBy(
        F.xxhash64(F.lit(seed), "source", *observation_cols), *observation_cols
    )
    sample = observations.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= sample_size
    )
    return sample.drop("draw").join(
        observations.groupBy(stratum_cols).agg(F.count("*").alias("stratum_size")),
        stratum_cols,
    )
