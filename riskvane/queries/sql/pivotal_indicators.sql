-- Each decision recomputed without each of its members.
WITH matched AS ${member_scores},
remaining AS (
    SELECT watchlist_id, month, absent.indicator_id, ${mean_risk_score} AS avg_risk_score
    FROM (SELECT DISTINCT watchlist_id, month, indicator_id FROM matched) AS absent
    JOIN matched USING (watchlist_id, month)
    WHERE matched.indicator_id != absent.indicator_id
    GROUP BY ALL
)
SELECT watchlist_id, month, indicator_id, avg_risk_score, regime, score_without, regime_without
FROM (
    SELECT * RENAME (avg_risk_score AS score_without), ${regime_of_score} AS regime_without FROM remaining
)
JOIN ${watchlist_decisions} USING (watchlist_id, month)
WHERE regime != regime_without
