-- Returns by asset class and the regime of the month before.
SELECT
    asset_class,
    regime,
    count(*) AS return_count,
    count(DISTINCT ticker) AS ticker_count,
    avg(return_pct) AS mean_return_pct,
    stddev_samp(return_pct) AS stddev_return_pct,
    count(*) FILTER (return_pct > 0) / count(*) AS positive_share
FROM ${class_returns} AS earned
JOIN ${monthly_decisions} AS decided ON decided.month + INTERVAL 1 MONTH = earned.month
GROUP BY ALL
