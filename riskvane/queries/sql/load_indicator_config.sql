-- The valid lines of the indicator files.
SELECT
    fields[1] AS indicator_id,
    fields[2] AS indicator_name,
    fields[3] AS category,
    fields[4] AS fred_series_id,
    fields[5] AS interpretation,
    lower(fields[6]) = 'true' AS is_active,
    fields[7] AS notes
FROM ${csv_fields}
WHERE file_kind = 'indicators' AND reason IS NULL
