-- Releases that move their figure by more than ten percent.
SELECT
    revision_id,
    lag(revision_id) OVER w AS previous_revision_id,
    indicator_id,
    observation_date,
    lag(value) OVER w AS old_value,
    value AS new_value,
    (new_value - old_value) / nullif(old_value, 0) * 100 AS change_pct
FROM ${revision_feed}
WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY indicator_id, observation_date ORDER BY released_at, revision_id)
QUALIFY abs(change_pct) > 10
