-- Each monthly return once for every class of its ticker.
FROM ${monthly_returns}
JOIN (SELECT DISTINCT ticker, asset_class FROM config_tickers WHERE is_active) USING (ticker)
WHERE return_pct IS NOT NULL AND asset_class IS NOT NULL
