-- Decisions whose regime differs from the list's previous one.
SELECT
    watchlist_id,
    month,
    lag(month) OVER w AS previous_month,
    lag(regime) OVER w AS previous_regime,
    regime,
    confidence,
    avg_risk_score
FROM ${watchlist_decisions}
WINDOW w AS (PARTITION BY watchlist_id ORDER BY month)
QUALIFY regime != previous_regime
