-- The standing row of each series and date.
SELECT * EXCLUDE (month), count(*) OVER (PARTITION BY indicator_id, observation_date) AS row_count
FROM ${measurements}
QUALIFY row_number() OVER (
    PARTITION BY indicator_id, observation_date ORDER BY loaded_at DESC NULLS LAST, value DESC, source NULLS LAST
) = 1
