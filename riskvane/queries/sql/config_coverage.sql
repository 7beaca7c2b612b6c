-- Observed ids against listed ids.
WITH observed AS (SELECT indicator_id, count(*) AS seen FROM ${clean_observations} GROUP BY ALL),
listed AS (
    SELECT indicator_id, count(*) AS listings, count(*) FILTER (is_active) AS active
    FROM config_indicators
    GROUP BY ALL
)
SELECT
    indicator_id,
    ifnull(seen, 0) AS observation_count,
    ifnull(listings, 0) AS config_rows,
    ifnull(active, 0) AS active_rows,
    CASE
        WHEN config_rows = 0 THEN 'unlisted'
        WHEN active_rows = 0 THEN 'inactive'
        WHEN observation_count = 0 THEN 'no_data'
        WHEN active_rows > 1 THEN 'overweighted'
        ELSE 'ok'
    END AS status
FROM observed FULL JOIN listed USING (indicator_id)
WHERE indicator_id IS NOT NULL
