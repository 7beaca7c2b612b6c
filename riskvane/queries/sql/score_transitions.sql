-- Scores in consecutive calendar months.
WITH scored AS (SELECT DISTINCT indicator_id, category, interpretation, month, risk_score FROM ${risk_scores})
SELECT
    category,
    earlier.risk_score AS from_score,
    later.risk_score AS to_score,
    count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY category, earlier.risk_score) AS probability
FROM scored AS earlier
JOIN scored AS later USING (indicator_id, category, interpretation)
WHERE later.month = earlier.month + INTERVAL 1 MONTH
GROUP BY category, from_score, to_score
