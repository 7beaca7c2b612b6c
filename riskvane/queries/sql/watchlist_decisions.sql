-- The monthly decision of each watchlist.
SELECT *, ${regime_of_score} AS regime, ${confidence_of_score} AS confidence
FROM (
    SELECT watchlist_id, month, count(DISTINCT indicator_id) AS indicator_count, ${mean_risk_score} AS avg_risk_score
    FROM ${member_scores}
    GROUP BY ALL
)
