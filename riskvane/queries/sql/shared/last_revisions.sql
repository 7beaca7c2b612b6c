-- The last revision of each figure.
FROM ${revision_feed}
QUALIFY row_number() OVER (
    PARTITION BY indicator_id, observation_date ORDER BY released_at DESC, revision_id DESC
) = 1
