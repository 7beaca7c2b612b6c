-- The cleaned observations with each answered series replaced by its last good reply.
WITH answered AS (
    SELECT upper(trim(indicator_id, ' ')) AS indicator_id, max(response_id) AS response_id
    FROM ${chosen_replies}
    WHERE indicator_id IS NOT NULL AND response_id IS NOT NULL
    GROUP BY 1
)
SELECT * EXCLUDE (loaded_at) FROM ${clean_observations} ANTI JOIN answered USING (indicator_id)
UNION ALL
SELECT indicator_id, observation_date, value, 'FRED_API'
FROM answered JOIN ${reply_entries} USING (response_id)
WHERE value IS NOT NULL
