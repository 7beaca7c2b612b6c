-- The replies with status 200 whose body is a complete JSON object with an observations list.
SELECT response_id, fred_series_id, body
FROM provider_responses
WHERE http_status = 200 AND json_type(try_cast(body AS JSON), '$.observations') = 'ARRAY'
