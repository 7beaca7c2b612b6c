-- Holt's recursion along each series.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT indicator_id, month, current_value, row_number() OVER (PARTITION BY indicator_id ORDER BY month) AS step
    FROM ${monthly_history}
), smoothed AS (
    SELECT *, current_value AS level, 0::DOUBLE AS slope FROM steps WHERE step = 1
    UNION ALL
    SELECT
        steps.*,
        0.3 * steps.current_value + 0.7 * (level + slope) AS new_level,
        0.1 * (new_level - level) + 0.9 * slope
    FROM smoothed JOIN steps ON steps.indicator_id = smoothed.indicator_id AND steps.step = smoothed.step + 1
)
SELECT * EXCLUDE (step) FROM smoothed
