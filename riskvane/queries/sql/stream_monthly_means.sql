-- Mean, size and last load of each series and month.
SELECT
    indicator_id,
    month,
    count(*) AS observation_count,
    ${exact_mean} AS current_value,
    max(loaded_at) AS last_loaded_at
FROM ${measurements}
GROUP BY ALL
