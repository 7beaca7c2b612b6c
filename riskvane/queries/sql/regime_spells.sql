-- Unbroken runs of one regime.
WITH decided AS ${watchlist_decisions},
spells AS (
    SELECT
        watchlist_id,
        min(month) AS first_month,
        max(month) AS last_month,
        regime,
        count(*)::INT AS month_count,
        min(avg_risk_score) AS low_score,
        max(avg_risk_score) AS high_score
    FROM (
        SELECT *, month - to_months(row_number() OVER (PARTITION BY watchlist_id, regime ORDER BY month)) AS run
        FROM decided
    )
    GROUP BY watchlist_id, regime, run
)
SELECT spells.*, decided.regime AS next_regime
FROM spells
LEFT JOIN decided ON decided.watchlist_id = spells.watchlist_id AND decided.month = last_month + INTERVAL 1 MONTH
