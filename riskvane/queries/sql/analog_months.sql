-- The three nearest earlier months by mean absolute score difference.
WITH scored AS (
    SELECT indicator_id, month, min(risk_score) AS score
    FROM ${score_history}
    WHERE yoy_change_pct IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT
        later.month,
        earlier.month AS analog_month,
        count(*) AS shared_series,
        sum(abs(later.score - earlier.score))::DOUBLE / count(*) AS distance
    FROM scored AS later JOIN scored AS earlier USING (indicator_id)
    WHERE earlier.month + INTERVAL 12 MONTH <= later.month
    GROUP BY ALL
)
SELECT
    month,
    (row_number() OVER (PARTITION BY month ORDER BY distance, analog_month DESC))::INT AS position,
    * EXCLUDE (month)
FROM compared
WHERE shared_series >= 10
QUALIFY position <= 3
