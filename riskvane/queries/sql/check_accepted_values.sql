-- Labels outside their lists.
WITH found (relation, column_name, found_value) AS (
    SELECT 'config_indicators', 'interpretation', interpretation
        FROM config_indicators WHERE interpretation NOT IN ('HIGHER_IS_RISKIER', 'LOWER_IS_RISKIER')
    UNION ALL SELECT 'config_indicators', 'category', category
        FROM config_indicators WHERE category NOT IN ('GROWTH', 'INFLATION', 'RATES', 'CREDIT')
    UNION ALL SELECT 'observations', 'source', source FROM observations WHERE source != 'FRED_API'
)
SELECT *, count(*) AS row_count FROM found GROUP BY ALL
