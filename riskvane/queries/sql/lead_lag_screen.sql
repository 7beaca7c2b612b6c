-- Each series' yearly change against that of unemployment up to a year later.
WITH changes AS (FROM ${monthly_history} WHERE yoy_change_pct IS NOT NULL)
SELECT
    own.indicator_id,
    date_diff('month', own.month, target.month)::INT AS lead_months,
    count(*) AS pair_count,
    CASE WHEN count(DISTINCT own.yoy_change_pct) > 1 AND count(DISTINCT target.yoy_change_pct) > 1
        THEN corr(own.yoy_change_pct, target.yoy_change_pct)
    END AS correlation
FROM changes AS own
JOIN changes AS target ON target.month BETWEEN own.month AND own.month + INTERVAL 12 MONTH
WHERE target.indicator_id = 'JOBLESS_RATE'
GROUP BY ALL
HAVING pair_count >= 24
