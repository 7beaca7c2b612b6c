-- The observations that the chosen replies hold.
SELECT indicator_id, observation_date, value, NULL::TIMESTAMPTZ AS loaded_at, 'FRED_API' AS source
FROM ${chosen_replies}
JOIN ${reply_entries} USING (response_id)
WHERE value IS NOT NULL
