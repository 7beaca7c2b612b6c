-- Each decision beside one from only the changes against a positive base exactly a year earlier.
WITH scored AS (
    FROM ${risk_scores}
    JOIN (
        SELECT
            indicator_id,
            month,
            prev_12month_value AS base,
            date_diff('month', lag(month, 12) OVER (PARTITION BY indicator_id ORDER BY month), month) AS base_age
        FROM ${monthly_history}
    ) USING (indicator_id, month)
), sound AS (
    SELECT month, avg_risk_score AS sound_score, ${regime_of_score} AS sound_regime
    FROM (SELECT month, ${mean_risk_score} AS avg_risk_score FROM scored WHERE base > 0 AND base_age = 12 GROUP BY ALL)
)
SELECT
    month,
    count(DISTINCT indicator_id) AS indicator_count,
    count(DISTINCT indicator_id) FILTER (yoy_change_pct IS NULL) AS without_change,
    count(DISTINCT indicator_id) FILTER (base < 0) AS with_negative_base,
    count(DISTINCT indicator_id) FILTER (base_age > 12) AS with_old_base,
    avg_risk_score,
    regime,
    sound_score,
    sound_regime
FROM scored JOIN ${monthly_decisions} USING (month) LEFT JOIN sound USING (month)
GROUP BY ALL
