-- The valid lines of the ticker files.
SELECT fields[1] AS ticker, fields[2] AS asset_name, fields[3] AS asset_class, lower(fields[4]) = 'true' AS is_active
FROM ${csv_fields}
WHERE file_kind = 'tickers' AND reason IS NULL
