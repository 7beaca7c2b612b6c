-- Size and date span of the five models.
SELECT
    'clean_observations' AS relation, 'bronze' AS layer, 'view' AS kind, count(*) AS row_count,
    min(observation_date) AS first_date, max(observation_date) AS last_date
FROM ${clean_observations}
UNION ALL SELECT 'clean_prices', 'bronze', 'view', count(*), min(price_date), max(price_date) FROM ${clean_prices}
UNION ALL SELECT 'monthly_signals', 'silver', 'view', count(*), min(month), max(month) FROM ${monthly_signals}
UNION ALL SELECT 'monthly_scorecard', 'gold', 'table', count(*), min(month), max(month) FROM ${monthly_scorecard}
UNION ALL
SELECT 'monthly_decisions', 'decisions', 'table', count(*), min(month), max(month) FROM ${monthly_decisions}
