-- Each series on a full calendar, carried forward through its gaps.
WITH history AS ${monthly_history},
calendar AS (
    SELECT indicator_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM history
    GROUP BY indicator_id
), filled AS (
    SELECT
        calendar.*,
        current_value AS filled_value,
        date_diff('month', history.month, calendar.month)::INT AS months_carried
    FROM calendar
    ASOF JOIN history ON history.indicator_id = calendar.indicator_id AND calendar.month >= history.month
)
SELECT
    *,
    (filled_value - lag(filled_value, 1) OVER w) / nullif(lag(filled_value, 1) OVER w, 0) * 100 AS mom_change_pct,
    (filled_value - lag(filled_value, 3) OVER w) / nullif(lag(filled_value, 3) OVER w, 0) * 100 AS qoq_change_pct,
    (filled_value - lag(filled_value, 12) OVER w) / nullif(lag(filled_value, 12) OVER w, 0) * 100 AS yoy_change_pct
FROM filled
WINDOW w AS (PARTITION BY indicator_id ORDER BY month)
