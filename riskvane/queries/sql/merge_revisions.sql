-- The cleaned observations with each revised figure decided by its last revision.
WITH decided AS ${last_revisions}
FROM ${clean_observations} ANTI JOIN decided USING (indicator_id, observation_date)
UNION ALL
SELECT indicator_id, observation_date, value, received_at, 'REVISION' FROM decided WHERE value IS NOT NULL
