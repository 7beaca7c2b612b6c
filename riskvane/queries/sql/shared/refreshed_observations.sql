-- The raw table after a full refresh, which leaves it alone if every fetch failed.
FROM ${reloaded_observations}
UNION ALL
FROM observations WHERE (SELECT count(response_id) FROM ${chosen_replies}) = 0
