"""Data quality checks. Each returns its violations; `build_check_report` counts them across checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """A data quality check on one column. `accepted` lists the allowed values for accepted_values."""

    column: str
    name: Literal["not_null", "unique", "accepted_values"]
    accepted: tuple[str, ...] = ()


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def find_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in `columns`, with the null column's name in `column_name`."""
    any_null = reduce(Column.__or__, map(F.isnull, columns))
    null_column_names = F.array(
        *(F.when(F.isnull(column), column) for column in columns)
    )
    return (
        df.filter(any_null)
        .select(F.explode(null_column_names).alias("column_name"), "*")
        .filter("column_name IS NOT NULL")
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`. Keys containing a null are ignored."""
    key_not_null = reduce(Column.__and__, map(F.isnotnull, key_columns))
    return (
        df.filter(key_not_null)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return values of `column` that are not in `accepted`, with their `row_count`. Nulls are ignored."""
    return (
        df.filter(~F.col(column).isin(*accepted))
        .groupBy(F.lit(column).alias("column_name"), F.col(column).alias("found_value"))
        .agg(F.count("*").alias("row_count"))
    )


def _check_result_struct(check: Check, failure_count: Column) -> Column:
    return F.struct(
        F.lit(check.column).alias("column_name"),
        F.lit(check.name).alias("check_name"),
        failure_count.alias("failures"),
    )


def _violation_condition(check: Check) -> Column:
    if check.name == "not_null":
        return F.isnull(check.column)
    if check.name == "accepted_values":
        return ~F.col(check.column).isin(*check.accepted)
    raise ValueError(f"Unknown check: {check.name}")


def _count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    result_dfs = [
        find_duplicate_keys(df, [check.column]).agg(
            F.array(_check_result_struct(check, F.count("*"))).alias("outcomes")
        )
        for check in checks
        if check.name == "unique"
    ]
    row_level_aggs = [
        _check_result_struct(check, F.count_if(_violation_condition(check)))
        for check in checks
        if check.name != "unique"
    ]
    if row_level_aggs:
        result_dfs.append(df.agg(F.array(*row_level_aggs).alias("outcomes")))
    return union_all(result_dfs).select(F.inline("outcomes"))


def union_by_relation(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-relation results, prepending a `relation` column with each relation's name."""
    return union_all(
        [df.select(F.lit(name).alias("relation"), "*") for name, df in results.items()]
    )


def build_check_report(
    checks_by_relation: Mapping[str, tuple[DataFrame, Sequence[Check]]],
) -> DataFrame:
    """Run each relation's checks and return one row per check with its failure count.

    All row-level checks on a relation share a single scan. Uniqueness checks count
    duplicated values; the other checks count rows.
    """
    failure_counts = {
        name: _count_failures(df, checks)
        for name, (df, checks) in checks_by_relation.items()
    }
    return union_by_relation(failure_counts).withColumn(
        "passed", F.col("failures") == 0
    )
