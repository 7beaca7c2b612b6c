-- The failures of the twelve standing checks.
WITH bronze AS ${clean_observations},
silver AS ${monthly_signals},
gold AS ${monthly_scorecard},
decided AS ${monthly_decisions},
counted (relation, column_name, check_name, failures) AS (
    SELECT 'clean_observations', 'indicator_id', 'not_null', count(*) - count(indicator_id) FROM bronze
    UNION ALL SELECT 'clean_observations', 'observation_date', 'not_null', count(*) - count(observation_date)
        FROM bronze
    UNION ALL SELECT 'clean_observations', 'value', 'not_null', count(*) - count(value) FROM bronze
    UNION ALL SELECT 'monthly_signals', 'indicator_id', 'not_null', count(*) - count(indicator_id) FROM silver
    UNION ALL SELECT 'monthly_signals', 'month', 'not_null', count(*) - count(month) FROM silver
    UNION ALL SELECT 'monthly_scorecard', 'month', 'not_null', count(*) - count(month) FROM gold
    UNION ALL SELECT 'monthly_scorecard', 'month', 'unique', count(month)
        FROM (SELECT month FROM gold GROUP BY month HAVING count(*) > 1)
    UNION ALL SELECT 'monthly_decisions', 'month', 'not_null', count(*) - count(month) FROM decided
    UNION ALL SELECT 'monthly_decisions', 'month', 'unique', count(month)
        FROM (SELECT month FROM decided GROUP BY month HAVING count(*) > 1)
    UNION ALL SELECT 'monthly_decisions', 'regime', 'not_null', count(*) - count(regime) FROM decided
    UNION ALL SELECT 'monthly_decisions', 'regime', 'accepted_values', count(*)
        FROM decided WHERE regime NOT IN ('RISK_ON', 'NEUTRAL', 'RISK_OFF')
    UNION ALL SELECT 'monthly_decisions', 'confidence', 'accepted_values', count(*)
        FROM decided WHERE confidence NOT IN ('HIGH', 'MEDIUM', 'LOW')
)
SELECT *, failures = 0 AS passed FROM counted
