-- The five furthest adverse moves per month and category.
SELECT
    month,
    category,
    (row_number() OVER (PARTITION BY month, category ORDER BY abs(yoy_change_pct) DESC, indicator_id))::INT
        AS position,
    indicator_id,
    abs(yoy_change_pct) AS adverse_change_pct,
    risk_score,
    current_value
FROM (SELECT DISTINCT * EXCLUDE (interpretation) FROM ${risk_scores})
WHERE category IS NOT NULL AND risk_score < 0
QUALIFY position <= 5
