-- Cleaned observations that name a series and hold a finite value.
SELECT *, date_trunc('month', observation_date)::DATE AS month
FROM ${clean_observations}
WHERE indicator_id IS NOT NULL AND isfinite(value)
