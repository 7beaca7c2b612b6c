-- The data lines of the configuration files, split into fields, with the reason for any rejection.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM config_lines
    WHERE line_no != 1 AND line_text != ''
), unquoted AS (
    SELECT
        *,
        [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') FOR field IN raw] AS fields,
        if(file_kind = 'tickers', 4, 7) AS width,
        if(file_kind = 'tickers', 4, 6) AS flag_position,
        if(file_kind = 'tickers', 20, 50) AS key_limit,
        if(file_kind = 'tickers', 'ticker', 'indicator_id') AS key_name
    FROM split
)
SELECT
    file_kind, file_name, line_no, line_text, fields,
    CASE
        WHEN regexp_matches(line_text, '^(("([^"]|"")*"|[^",][^,]*|),)*"([^"]|"")*"[^,"]')
            THEN 'text after a closing quote'
        WHEN array_to_string(raw, ',') IS DISTINCT FROM line_text THEN 'unclosed quote'
        WHEN len(fields) != width THEN printf('%d fields, not %d', len(fields), width)
        WHEN lower(fields[flag_position]) NOT IN ('true', 'false') THEN 'is_active is not true or false'
        WHEN length(fields[1]) > key_limit THEN printf('%s is longer than %d characters', key_name, key_limit)
    END AS reason
FROM unquoted
