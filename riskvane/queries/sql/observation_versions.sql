-- The revisions that change their figure, numbered, with their spans of validity.
WITH changes AS (
    FROM ${revision_feed}
    WINDOW w AS (PARTITION BY indicator_id, observation_date ORDER BY released_at, revision_id)
    QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)
SELECT
    indicator_id,
    observation_date,
    (row_number() OVER w)::INT AS version,
    revision_id,
    value,
    released_at AS valid_from,
    lead(released_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY indicator_id, observation_date ORDER BY released_at, revision_id)
