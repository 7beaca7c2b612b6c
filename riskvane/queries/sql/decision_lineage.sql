-- The observations behind each decision, by role and source.
WITH scored AS (
    FROM (
        SELECT indicator_id, month, lag(month, 12) OVER (PARTITION BY indicator_id ORDER BY month) AS base_month
        FROM ${monthly_history}
    )
    SEMI JOIN ${risk_scores} USING (indicator_id, month)
), wanted AS (
    SELECT indicator_id, month, 'current' AS role, month AS dated FROM scored
    UNION ALL SELECT indicator_id, month, 'base', base_month FROM scored
)
SELECT
    wanted.month,
    role,
    source,
    count(*) AS row_count,
    count(DISTINCT wanted.indicator_id) AS series_count,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM wanted
JOIN ${measurements} AS evidence ON evidence.indicator_id = wanted.indicator_id AND evidence.month = dated
GROUP BY ALL
