"""Convert provider responses into raw observations and a load audit."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskvane.functions.dates import resolve_run_timestamp
from riskvane.operators.joins import salted_join
from riskvane.rules import DEFAULT_RULES, PROVIDER_SOURCE, Rules
from riskvane.sources.replies import drop_null_entries, parse_responses, cast_entries


def get_active_series(config: DataFrame) -> DataFrame:
    """Return the indicator id and provider series id of each active config row."""
    return config.filter("is_active").select("indicator_id", "fred_series_id")


def get_latest_responses(
    responses: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the call count, last error, and latest successful response's id and entries per provider series."""
    successful_response_id = F.when(F.isnull("error"), F.col("response_id"))
    return (
        responses.groupBy("fred_series_id")
        .agg(
            F.count("*").alias("calls"),
            F.max_by("error", "response_id").alias("last_error"),
            F.max(successful_response_id).alias("response_id"),
            F.max_by("entries", successful_response_id).alias("entries"),
        )
        .withColumn("entries", cast_entries(F.col("entries"), as_of, rules))
    )


def extract_series(
    config: DataFrame, responses: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the fetched `entries` and load audit columns for each active config row.

    `fetched` counts all entries, and `kept` counts those with a non-null value.
    """
    latest_responses = get_latest_responses(parse_responses(responses), as_of, rules)
    is_successful = F.isnotnull("response_id")

    def zero_if_null(count: Column) -> Column:
        return F.coalesce(count, F.lit(0)).cast("long")

    return salted_join(
        get_active_series(config),
        latest_responses,
        ["fred_series_id"],
        "left",
        split_copies=True,
    ).select(
        "indicator_id",
        "fred_series_id",
        F.when(is_successful, "ok")
        .when(F.isnull("calls"), "no_reply")
        .otherwise("failed")
        .alias("status"),
        zero_if_null(F.col("calls")).alias("calls"),
        zero_if_null(F.array_size("entries")).alias("fetched"),
        zero_if_null(F.array_size(drop_null_entries(F.col("entries")))).alias("kept"),
        F.when(
            ~is_successful, F.coalesce("last_error", F.lit("no reply landed"))
        ).alias("error"),
        "entries",
    )


def any_fetched(extracted_series: DataFrame) -> bool:
    """Return whether at least one series has a successful response, even an empty one."""
    return not extracted_series.filter("status = 'ok'").isEmpty()


def to_raw_observations(
    extracted_series: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Explode fetched entries into raw observations under their configured indicator ids, dropping null values."""
    return extracted_series.select(
        "indicator_id",
        F.inline("entries"),
        F.lit(resolve_run_timestamp(run_at)).alias("loaded_at"),
        F.lit(PROVIDER_SOURCE).alias("source"),
    ).filter("value IS NOT NULL")


def refresh_diff(old_measurements: DataFrame, new_measurements: DataFrame) -> DataFrame:
    """Count the dates removed, added, changed and unchanged by a reload, per series.

    Uses a union and staged aggregations instead of a join, which would skew on high-volume series.
    """
    old_only, new_only, in_both = 1, 2, 3
    key_columns = ["indicator_id", "observation_date", "value"]
    side_mask = F.col("sides")
    combined = old_measurements.select(
        *key_columns, F.lit(old_only).alias("sides")
    ).unionByName(new_measurements.select(*key_columns, F.lit(new_only).alias("sides")))
    date_diffs = (
        combined.groupBy(key_columns)
        .agg(F.bit_or(side_mask).alias("sides"))
        .groupBy("indicator_id", "observation_date")
        .agg(
            F.bit_or(side_mask).alias("sides"),
            F.every(side_mask == in_both).alias("same"),
        )
    )
    series_mask = F.bit_or(side_mask)
    return date_diffs.groupBy("indicator_id").agg(
        F.when(series_mask == old_only, "lost")
        .when(series_mask == new_only, "new")
        .otherwise("kept")
        .alias("status"),
        F.count_if(side_mask == old_only).alias("dates_lost"),
        F.count_if(side_mask == new_only).alias("dates_gained"),
        F.count_if((side_mask == in_both) & ~F.col("same")).alias("dates_changed"),
        F.count_if("same").alias("dates_same"),
    )
