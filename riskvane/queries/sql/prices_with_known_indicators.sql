-- Each price with the newest headline figures loaded before its day.
WITH quotes AS (SELECT ticker, price_date, close_price FROM ${clean_prices} WHERE isfinite(close_price)),
known AS (
    SELECT price_date, indicator_id, max({day: observation_date, loaded: loaded_at, value: value}) AS figure
    FROM (SELECT DISTINCT price_date FROM quotes)
    JOIN ${measurements} ON epoch_us(loaded_at) < epoch_us(price_date) AND observation_date <= price_date
    WHERE indicator_id IN ('JOBLESS_RATE', 'RISK_SPREAD')
    GROUP BY ALL
)
SELECT
    quotes.*,
    jobless.figure.day AS unemployment_date,
    jobless.figure.value AS unemployment_rate,
    spread.figure.day AS spread_date,
    spread.figure.value AS credit_spread
FROM quotes
LEFT JOIN (FROM known WHERE indicator_id = 'JOBLESS_RATE') AS jobless USING (price_date)
LEFT JOIN (FROM known WHERE indicator_id = 'RISK_SPREAD') AS spread USING (price_date)
