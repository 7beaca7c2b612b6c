-- The newest standing figure of each series.
SELECT indicator_id, observation_date, value, revision_id, released_at
FROM ${last_revisions}
WHERE value IS NOT NULL
QUALIFY observation_date = max(observation_date) OVER (PARTITION BY indicator_id)
