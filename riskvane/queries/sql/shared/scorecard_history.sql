-- The scorecard over the whole history.
SELECT month, indicator_count, round(COLUMNS(* EXCLUDE (month, indicator_count))::DECIMAL(38, 8), 2)::DOUBLE
FROM (
    SELECT
        month,
        count(DISTINCT indicator_id) AS indicator_count,
        avg(risk_score) AS avg_risk_score,
        avg(risk_score) FILTER (category = 'GROWTH') AS growth_score,
        avg(risk_score) FILTER (category = 'INFLATION') AS inflation_score,
        avg(risk_score) FILTER (category = 'RATES') AS rates_score,
        avg(risk_score) FILTER (category = 'CREDIT') AS credit_score,
        any_value(current_value) FILTER (indicator_id = 'JOBLESS_RATE') AS unemployment_rate,
        any_value(yoy_change_pct) FILTER (indicator_id = 'PRICE_LEVEL') AS cpi_yoy_change,
        any_value(current_value) FILTER (indicator_id = 'RISK_SPREAD') AS credit_spread
    FROM ${score_history}
    GROUP BY month
)
