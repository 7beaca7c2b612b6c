-- Each active config row with the id of its last good reply, if it has one.
SELECT indicator_id, fred_series_id, response_id
FROM config_indicators
LEFT JOIN (SELECT fred_series_id, max(response_id) AS response_id FROM ${good_replies} GROUP BY ALL)
    USING (fred_series_id)
WHERE is_active
