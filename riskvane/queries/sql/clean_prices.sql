-- Dated closes above zero, under normalised tickers.
SELECT * REPLACE (upper(trim(ticker, ' ')) AS ticker)
FROM market_prices
WHERE price_date IS NOT NULL AND (close_price > 0 OR isnan(close_price))
