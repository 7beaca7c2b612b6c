-- Open, high, low and close of each ticker and month.
SELECT
    ticker,
    date_trunc('month', price_date)::DATE AS month,
    first(price ORDER BY price_date, loaded_at NULLS FIRST, price) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY price_date, loaded_at NULLS FIRST, price) AS close_price,
    count(*) AS quote_count
FROM (SELECT * RENAME (close_price AS price) FROM ${clean_prices})
WHERE ticker IS NOT NULL AND isfinite(price)
GROUP BY ALL
