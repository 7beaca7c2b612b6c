-- The signals of every series over its whole history.
WITH means AS (
    SELECT indicator_id, date_trunc('month', observation_date)::DATE AS month, ${exact_mean} AS current_value
    FROM ${clean_observations}
    WHERE isfinite(value)
    GROUP BY ALL
)
SELECT
    *,
    (current_value - lag(current_value, 1) OVER w) / nullif(lag(current_value, 1) OVER w, 0) * 100
        AS mom_change_pct,
    (current_value - lag(current_value, 3) OVER w) / nullif(lag(current_value, 3) OVER w, 0) * 100
        AS qoq_change_pct,
    (current_value - lag(current_value, 12) OVER w) / nullif(lag(current_value, 12) OVER w, 0) * 100
        AS yoy_change_pct,
    avg(current_value) OVER (w ROWS 2 PRECEDING) AS rolling_3month_avg
FROM means
WINDOW w AS (PARTITION BY indicator_id ORDER BY month)
