-- Keys that several rows hold.
WITH held (relation, key_id, key_date) AS (
    SELECT 'clean_observations', indicator_id, observation_date FROM ${clean_observations}
    UNION ALL SELECT 'clean_prices', ticker, price_date FROM ${clean_prices}
    UNION ALL SELECT 'config_indicators', indicator_id, NULL FROM config_indicators
    UNION ALL SELECT 'config_tickers', ticker, NULL FROM config_tickers
)
SELECT *, count(*) AS row_count FROM held WHERE key_id IS NOT NULL GROUP BY ALL HAVING row_count > 1
