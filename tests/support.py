"""Helpers for building small test inputs and comparing result sets."""

import json
from contextlib import contextmanager
from datetime import UTC, date, datetime
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskvane import schemas
from riskvane.queries.definitions import load_query_sql
from riskvane.rules import HIGHER_IS_RISKIER
from riskvane.storage.commits import CommitLog
from riskvane.storage.store import Store

NAN, INF = float("nan"), float("inf")
MEANS_SCHEMA = "indicator_id string, month date, current_value double"

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}


def month(year, number):
    """Return the first day of a month. Numbers outside 1 to 12 roll over into other years."""
    return date(year + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def utc(*fields):
    return datetime(*fields, tzinfo=UTC)


def make_arrow_table(schema, rows):
    """Build an Arrow table from a DDL schema string, padding short rows with nulls."""
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array(
                [row[index] if index < len(row) else None for row in rows],
                _ARROW_TYPES[data_type],
            )
            for index, (name, data_type) in enumerate(fields)
        }
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, list(rows)))


def observations(spark, rows):
    return make_df(spark, schemas.OBSERVATIONS, rows)


def series(name, values, start=date(2023, 1, 1)):
    """Return one row per month from `start`, skipping months whose value is None."""
    return [
        (name, month(start.year, start.month + offset), float(value))
        for offset, value in enumerate(values)
        if value is not None
    ]


def listing(
    name,
    category="GROWTH",
    interpretation=HIGHER_IS_RISKIER,
    active=True,
    provider_id=None,
):
    return name, "A series", category, provider_id or name, interpretation, active


def config(spark, *config_rows):
    return make_df(spark, schemas.CONFIG_INDICATORS, config_rows)


def make_response_body(*entries):
    return json.dumps(
        {"observations": [{"date": day, "value": value} for day, value in entries]}
    )


def make_response(response_id, provider_id, body, status=200):
    return response_id, provider_id, utc(2025, 7, 15), status, body


def collect_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that is incremented each time a row is read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def count_scanned_rows(store, relation):
    """Return the number of rows scanned from files during a full read of a keyed table."""
    session = store.spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = Store(session, store.location).read(relation)
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir, name) -> pd.DataFrame:
    """Run the named SQL definition in DuckDB and return the result as a pandas DataFrame."""
    return run_sql(data_dir, load_query_sql(name)).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _normalize_for_comparison(table):
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(actual: pa.Table, expected: pa.Table, tolerance=1e-9):
    """Assert that schemas and rows match, ignoring row order. The tolerance applies only to floating-point columns."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
            assert actual_col.is_null().equals(expected_col.is_null()), name
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], name


@contextmanager
def stopped_before_write(number):
    """Inject a failure just before table write `number` (1-based) and assert that the block raises it."""
    original_write, calls = CommitLog.write, []

    def failing_write(commit_log, rows, kind, **options):
        calls.append(kind)
        if len(calls) == number:
            raise RuntimeError("stopped on purpose")
        return original_write(commit_log, rows, kind, **options)

    with mock.patch.object(CommitLog, "write", failing_write), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
