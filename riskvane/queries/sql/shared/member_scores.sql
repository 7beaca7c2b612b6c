-- The scores of each watchlist's distinct members.
FROM (SELECT DISTINCT * FROM watchlist_members) JOIN ${risk_scores} USING (indicator_id)
