-- Every monthly mean beside the means 1, 3 and 12 rows before it.
SELECT
    *,
    lag(current_value, 1) OVER w AS prev_month_value,
    lag(current_value, 3) OVER w AS prev_3month_value,
    lag(current_value, 12) OVER w AS prev_12month_value,
    (current_value - prev_month_value) / nullif(prev_month_value, 0) * 100 AS mom_change_pct,
    (current_value - prev_12month_value) / nullif(prev_12month_value, 0) * 100 AS yoy_change_pct
FROM (
    SELECT indicator_id, month, count(*) AS observation_count, ${exact_mean} AS current_value
    FROM ${measurements}
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY indicator_id ORDER BY month)
