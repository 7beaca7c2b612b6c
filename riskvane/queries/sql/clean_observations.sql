-- Observations with a date and a value, under normalised ids.
SELECT * REPLACE (upper(trim(indicator_id, ' ')) AS indicator_id)
FROM observations
WHERE observation_date IS NOT NULL AND value IS NOT NULL
