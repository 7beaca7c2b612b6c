-- Ids that equal an observed id once case and all padding are set right.
WITH found (relation, found_id) AS (
    SELECT 'clean_observations', indicator_id FROM ${clean_observations}
    UNION ALL SELECT 'config_indicators', indicator_id FROM config_indicators
    UNION ALL SELECT 'watchlist_members', indicator_id FROM watchlist_members
)
SELECT *, upper(trim(found_id, concat(' ', chr(9), chr(10), chr(13), chr(160)))) AS intended_id, count(*) AS row_count
FROM found
WHERE intended_id != found_id AND intended_id IN (SELECT indicator_id FROM ${clean_observations})
GROUP BY ALL
