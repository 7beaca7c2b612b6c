-- The distinct revisions that name a figure; a withdrawal has a null value.
SELECT DISTINCT * REPLACE (upper(trim(indicator_id, ' ')) AS indicator_id, if(isfinite(value), value, NULL) AS value)
FROM revisions
WHERE indicator_id IS NOT NULL AND observation_date IS NOT NULL
