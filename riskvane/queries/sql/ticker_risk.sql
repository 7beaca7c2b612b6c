-- Drawdown and trailing volatility.
WITH drawn AS (
    SELECT
        *,
        max(month_close) OVER (PARTITION BY ticker ORDER BY month) AS peak_close,
        (month_close - peak_close) / peak_close * 100 AS drawdown_pct
    FROM ${monthly_returns}
)
SELECT
    ticker,
    month,
    peak_close,
    drawdown_pct,
    min(drawdown_pct) OVER (PARTITION BY ticker ORDER BY month) AS worst_drawdown_pct,
    CASE WHEN count(return_pct) OVER w >= 6 THEN stddev_samp(return_pct) OVER w * sqrt(12) END AS volatility_pct
FROM drawn
WINDOW w AS (PARTITION BY ticker ORDER BY month RANGE INTERVAL 11 MONTH PRECEDING)
