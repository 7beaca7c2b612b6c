-- Each month against the 36 calendar months before it.
WITH history AS ${monthly_history}
SELECT
    indicator_id,
    own.month,
    own.current_value,
    count(*)::INT AS baseline_count,
    CASE WHEN min(past.current_value) < max(past.current_value)
        THEN (own.current_value - avg(past.current_value)) / stddev_samp(past.current_value)
    END AS z_score,
    count(*) FILTER (past.current_value < own.current_value) / count(*) AS share_below
FROM history AS own JOIN history AS past USING (indicator_id)
WHERE date_diff('month', past.month, own.month) BETWEEN 1 AND 36
GROUP BY indicator_id, own.month, own.current_value
HAVING count(*) >= 12
