-- Each series' monthly change against the next month's mean return of each class.
SELECT
    indicator_id,
    asset_class,
    count(*) AS pair_count,
    CASE WHEN count(DISTINCT mom_change_pct) > 1 AND count(DISTINCT class_return) > 1
        THEN corr(mom_change_pct, class_return)
    END AS correlation
FROM ${monthly_history} AS history
JOIN (SELECT month, asset_class, avg(return_pct) AS class_return FROM ${class_returns} GROUP BY ALL) AS classes
    ON classes.month = history.month + INTERVAL 1 MONTH
WHERE mom_change_pct IS NOT NULL
GROUP BY ALL
HAVING pair_count >= 24
