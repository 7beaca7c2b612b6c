-- The entries of good replies within the five years loaded; a value that is no number is null.
SELECT
    response_id,
    if(regexp_full_match(entry ->> 'date', '\d{4}-\d\d-\d\d'), try_cast(entry ->> 'date' AS DATE), NULL)
        AS observation_date,
    if(isfinite(try_cast(entry ->> 'value' AS DOUBLE)), try_cast(entry ->> 'value' AS DOUBLE), NULL) AS value
FROM (SELECT response_id, unnest(try_cast(body AS JSON) -> '$.observations[*]') AS entry FROM ${good_replies})
WHERE observation_date BETWEEN DATE '2020-07-16' AND DATE '2025-07-15'
