-- Span and usual gap of each series.
SELECT
    indicator_id,
    min(observation_date) AS first_date,
    max(observation_date) AS last_date,
    count(*) AS date_count,
    quantile_disc(gap, 0.5)::INT AS usual_gap_days,
    (DATE '2025-06-15' - last_date)::INT AS age_days,
    age_days > 3 * usual_gap_days AS stale
FROM (
    SELECT *, observation_date - lag(observation_date) OVER (PARTITION BY indicator_id ORDER BY observation_date) AS gap
    FROM (SELECT DISTINCT indicator_id, observation_date FROM ${measurements})
)
GROUP BY indicator_id
