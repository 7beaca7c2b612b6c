"""Streaming job that aggregates raw quotes into monthly price bars."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskvane.operators.clean import filter_finite_prices
from riskvane.operators.markets import build_price_bars
from riskvane.storage import relations
from riskvane.storage.store import Store
from riskvane.streaming import runner


def start_price_bars(
    prices: DataFrame, store: Store, *, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly OHLC bars for each ticker, including the current partial month."""
    table = store.keyed(relations.LIVE_PRICE_BARS)
    return runner.start(
        build_price_bars(filter_finite_prices(prices)),
        store,
        "price_bars",
        table.upsert,
        every,
    )
