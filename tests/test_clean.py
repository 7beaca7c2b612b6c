"""Tests for bronze layer cleaning."""

from datetime import date

import pyarrow.parquet as pq

from riskvane import schemas
from riskvane.operators.clean import (
    clean_observations,
    clean_prices,
    get_rejected_observations,
)
from riskvane.sources.tables import read_feeds
from tests.support import (
    INF,
    NAN,
    make_arrow_table,
    make_df,
    observations,
    collect_rows,
)

DAY = date(2024, 1, 1)


def test_id_normalization_only_trims_spaces_and_uppercases(spark):
    expected_ids = {
        " rate ": "RATE",
        "  ": "",
        "\trate": "\tRATE",
        "\xa0rate": "\xa0RATE",
        "épi": "ÉPI",
        "ß": "SS",
    }
    raw_df = observations(
        spark, [(name, DAY, float(i)) for i, name in enumerate([*expected_ids, None])]
    )
    cleaned_df = clean_observations(raw_df)

    assert [name for _, name in collect_rows(cleaned_df, "value", "indicator_id")] == [
        *expected_ids.values(),
        None,
    ]
    assert collect_rows(clean_observations(cleaned_df)) == collect_rows(cleaned_df)


def test_rejects_only_rows_with_null_date_or_value(spark):
    valid_rows = [("A", DAY, value) for value in (0.0, -1.0, -1.0, NAN, INF)]
    raw_df = observations(
        spark, [*valid_rows, ("b", None, 1.0), ("c", DAY, None), ("d", None, None)]
    )

    assert clean_observations(raw_df).count() == len(valid_rows)
    assert collect_rows(
        get_rejected_observations(raw_df), "indicator_id", "reason"
    ) == [
        ("b", "missing date"),
        ("c", "missing value"),
        ("d", "missing date, missing value"),
    ]


def test_prices_require_date_and_positive_close(spark):
    rows = [
        ("undated", None, 5.0),
        *((" fund ", DAY, close) for close in (None, 0.0, -1.0, 0.01, INF)),
    ]

    assert collect_rows(
        clean_prices(make_df(spark, schemas.MARKET_PRICES, rows)),
        "ticker",
        "close_price",
    ) == [
        ("FUND", 0.01),
        ("FUND", INF),
    ]


def test_parquet_statistics_do_not_prune_nan_close_in_any_feed(spark, tmp_path):
    feed_paths = [str(tmp_path / name) for name in ("one.parquet", "two.parquet")]
    for path in feed_paths:
        pq.write_table(
            make_arrow_table(
                schemas.MARKET_PRICES, [("A", DAY, -1.0), ("B", DAY, NAN)]
            ),
            path,
        )

    assert collect_rows(
        clean_prices(read_feeds(spark, "market_prices", *feed_paths)), "ticker"
    ) == [("B",), ("B",)]
