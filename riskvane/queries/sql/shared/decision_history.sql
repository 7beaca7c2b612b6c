-- The decisions over the whole history.
SELECT
    month,
    ${regime_of_score} AS regime,
    ${confidence_of_score} AS confidence,
    * EXCLUDE (month, indicator_count, rates_score, cpi_yoy_change),
    printf(
        'Regime: %s | Avg Score: %.2f | Growth: %.2f | Inflation: %.2f | Credit: %.2f'
            || ' | Unemployment: %.2f%% | Credit Spread: %.2fbps',
        regime, avg_risk_score, ifnull(growth_score, 0), ifnull(inflation_score, 0), ifnull(credit_score, 0),
        unemployment_rate, credit_spread
    ) AS rationale
FROM ${scorecard_history}
