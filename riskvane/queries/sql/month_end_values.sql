-- The last observation of each series and month.
WITH closing AS (
    SELECT indicator_id, month, observation_date AS last_date, value AS last_value
    FROM ${measurements}
    QUALIFY row_number() OVER (
        PARTITION BY indicator_id, month ORDER BY observation_date DESC, loaded_at DESC NULLS LAST, value DESC
    ) = 1
)
SELECT *, (last_value - lag(last_value, 12) OVER w) / nullif(lag(last_value, 12) OVER w, 0) * 100 AS yoy_change_pct
FROM closing
WINDOW w AS (PARTITION BY indicator_id ORDER BY month)
