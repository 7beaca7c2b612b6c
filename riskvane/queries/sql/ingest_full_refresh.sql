-- The raw table after a full refresh, but for the run's timestamp.
SELECT * EXCLUDE (loaded_at) FROM ${refreshed_observations}
