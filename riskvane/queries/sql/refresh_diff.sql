-- The dates that each series would lose, gain and change in a full refresh.
WITH refreshed AS ${refreshed_observations},
before AS (
    SELECT indicator_id, observation_date, list(DISTINCT value ORDER BY value) AS old_values
    FROM ${measurements}
    GROUP BY ALL
), after AS (
    WITH observations AS (FROM refreshed)
    SELECT indicator_id, observation_date, list(DISTINCT value ORDER BY value) AS new_values
    FROM ${measurements}
    GROUP BY ALL
)
SELECT
    indicator_id,
    CASE WHEN count(new_values) = 0 THEN 'lost' WHEN count(old_values) = 0 THEN 'new' ELSE 'kept' END AS status,
    count(*) FILTER (new_values IS NULL) AS dates_lost,
    count(*) FILTER (old_values IS NULL) AS dates_gained,
    count(*) FILTER (old_values != new_values) AS dates_changed,
    count(*) FILTER (old_values = new_values) AS dates_same
FROM before FULL JOIN after USING (indicator_id, observation_date)
GROUP BY ALL
