-- The last three years of scores, one row per active config row.
SELECT month, indicator_id, category, interpretation, current_value, yoy_change_pct, risk_score
FROM ${score_history}
WHERE month >= DATE '2022-07-01'
