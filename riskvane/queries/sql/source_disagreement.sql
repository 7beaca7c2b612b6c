-- Figures whose sources stand by different values.
WITH standing AS (
    FROM ${measurements}
    WHERE source IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY indicator_id, observation_date, source ORDER BY loaded_at DESC NULLS LAST, value DESC
    ) = 1
)
SELECT
    indicator_id,
    observation_date,
    count(*) AS source_count,
    min(value) AS low_value,
    max(value) AS high_value,
    first(source ORDER BY value, source) AS low_source,
    first(source ORDER BY value DESC, source) AS high_source
FROM standing
GROUP BY ALL
HAVING low_value < high_value
