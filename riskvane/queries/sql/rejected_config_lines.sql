-- The invalid lines of both lists.
SELECT 'config_' || file_kind AS relation, file_name, line_no, reason, line_text
FROM ${csv_fields}
WHERE file_kind IN ('indicators', 'tickers') AND reason IS NOT NULL
