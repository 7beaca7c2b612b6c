-- Raw observations, once for each required column that they lack.
SELECT 'indicator_id' AS column_name, * FROM observations WHERE indicator_id IS NULL
UNION ALL SELECT 'observation_date', * FROM observations WHERE observation_date IS NULL
UNION ALL SELECT 'value', * FROM observations WHERE value IS NULL
