-- How the fetch of each active config row went.
WITH attempts AS (
    SELECT fred_series_id, count(*) AS calls, arg_max_null(http_status, response_id) AS last_status
    FROM provider_responses
    GROUP BY ALL
), entries AS (
    SELECT response_id, count(*) AS fetched, count(value) AS kept FROM ${reply_entries} GROUP BY ALL
)
SELECT
    indicator_id,
    fred_series_id,
    CASE WHEN response_id IS NOT NULL THEN 'ok' WHEN calls IS NULL THEN 'no_reply' ELSE 'failed' END AS status,
    ifnull(calls, 0) AS calls,
    ifnull(fetched, 0) AS fetched,
    ifnull(kept, 0) AS kept,
    CASE
        WHEN status = 'ok' THEN NULL
        WHEN status = 'no_reply' THEN 'no reply landed'
        WHEN last_status = 200 THEN 'body is not a complete list of observations'
        ELSE ifnull('HTTP status ' || last_status, 'no answer')
    END AS error
FROM ${chosen_replies}
LEFT JOIN attempts USING (fred_series_id)
LEFT JOIN entries USING (response_id)
