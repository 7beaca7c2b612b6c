-- Month-end closes of the active tickers, against the calendar month before.
WITH closes AS (
    SELECT ticker, month, close_price AS month_close
    FROM ${stream_price_bars}
    WHERE ticker IN (SELECT ticker FROM config_tickers WHERE is_active)
)
SELECT own.*, (own.month_close - earlier.month_close) / earlier.month_close * 100 AS return_pct
FROM closes AS own
LEFT JOIN closes AS earlier ON earlier.ticker = own.ticker AND earlier.month + INTERVAL 1 MONTH = own.month
