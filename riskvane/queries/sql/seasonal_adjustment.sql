-- Classical additive decomposition.
WITH history AS ${monthly_history},
trended AS (
    SELECT
        indicator_id,
        own.month,
        own.current_value,
        CASE WHEN count(*) = 13
            THEN sum(near.current_value / if(abs(date_diff('month', near.month, own.month)) = 6, 24, 12))
        END AS trend,
        month(own.month) AS season
    FROM history AS own JOIN history AS near USING (indicator_id)
    WHERE abs(date_diff('month', near.month, own.month)) <= 6
    GROUP BY indicator_id, own.month, own.current_value
), effects AS (
    SELECT indicator_id, season, effect - avg(effect) OVER (PARTITION BY indicator_id) AS seasonal
    FROM (SELECT indicator_id, season, avg(current_value - trend) AS effect FROM trended GROUP BY ALL)
    QUALIFY count(effect) OVER (PARTITION BY indicator_id) = 12
)
SELECT * EXCLUDE (season), current_value - seasonal AS adjusted_value
FROM trended JOIN effects USING (indicator_id, season)
