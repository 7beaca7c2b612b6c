-- A first-order autoregression per series, run three months on.
WITH history AS ${monthly_history},
fits AS (
    SELECT
        indicator_id,
        regr_intercept(later.current_value, earlier.current_value) AS intercept,
        regr_slope(later.current_value, earlier.current_value) AS slope,
        count(*) AS pair_count
    FROM history AS earlier JOIN history AS later USING (indicator_id)
    WHERE later.month = earlier.month + INTERVAL 1 MONTH
    GROUP BY indicator_id
    HAVING count(*) >= 24 AND min(earlier.current_value) < max(earlier.current_value)
), ahead AS (
    SELECT
        *,
        intercept + slope * last_value AS one,
        intercept + slope * one AS two,
        intercept + slope * two AS three,
        unnest([1, 2, 3]) AS horizon
    FROM fits
    JOIN (
        SELECT indicator_id, max(month) AS last_month, arg_max(current_value, month) AS last_value
        FROM history
        GROUP BY ALL
    ) USING (indicator_id)
)
SELECT
    indicator_id,
    horizon,
    (last_month + to_months(horizon))::DATE AS month,
    [one, two, three][horizon] AS forecast,
    intercept,
    slope,
    pair_count
FROM ahead
