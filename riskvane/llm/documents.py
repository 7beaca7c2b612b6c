"""Helpers for keying documents and joining operator results back to the input rows.

A document is keyed by its `id` and a hash of its text, the `version`, so that null and duplicate ids
are handled safely. During processing, the input columns are nested in a struct named `row` to avoid
name collisions with the operator's working columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["id", "version"]


def key_columns(id_col: str, text_col: str) -> list[Column]:
    """Return the document key columns, `id` and `version`."""
    return [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version")]


def key_schema(keyed_df: DataFrame) -> str:
    """Return the DDL schema string for the DataFrame's two key columns."""
    return f"id {keyed_df.schema['id'].dataType.simpleString()}, version bigint"


def utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def to_keyed_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the `id`, `version` and UTF-8 `data` of every row."""
    return docs.select(
        *key_columns(id_col, text_col), utf8_bytes(F.col(text_col)).alias("data")
    )


def wrap_rows(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in the struct `row` and add the named working columns."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_columns.items()),
    )


def unwrap_rows(
    wrapped_df: DataFrame, added_columns: dict[str, Column] | None = None
) -> DataFrame:
    """Restore the input columns from `row`. Each added column replaces one of the same name or is appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in wrapped_df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (added_columns or {}).items()
    }
    return wrapped_df.select(*columns.values())


def join_results(
    docs: DataFrame, results_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Wrap the input rows and left-join the results on `key`. Expects at most one result per key."""
    keyed_results_df = results_df.withColumn("key", F.struct(*KEY)).drop(*KEY)
    return wrap_rows(docs, key=F.struct(*key_columns(id_col, text_col))).join(
        keyed_results_df, "key", "left"
    )
